WITH rules (rule_name, low, high) AS (
    VALUES ('age_range', 0, 120), ('stay_range', 0, 65535), ('charges_negative', 0, NULL)
), checked AS (
    SELECT discharge_id, unnest(['age_range', 'stay_range', 'charges_negative']) AS rule_name,
        unnest([age, length_of_stay, total_charges]) AS value
    FROM discharges
)
SELECT rule_name, count(value) AS checked_rows, count(*) FILTER (value < low OR value > high) AS violations,
    min(discharge_id) FILTER (value < low OR value > high) AS first_discharge_id
FROM rules LEFT JOIN checked USING (rule_name)
GROUP BY rule_name
