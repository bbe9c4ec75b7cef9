SELECT min(discharge_id) AS discharge_id, source_row_id, count(*) - 1 AS copies_removed
FROM discharges
WHERE source_row_id IS NOT NULL
GROUP BY source_row_id, facility_id, admission_date, discharge_date, length_of_stay, age, gender,
    race_ethnicity, primary_diagnosis, payer, total_charges
UNION ALL
SELECT discharge_id, NULL, 0 FROM discharges WHERE source_row_id IS NULL
