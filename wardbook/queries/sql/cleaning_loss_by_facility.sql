WITH fields AS (
    SELECT sender, sender_key,
        unnest(['admission_date', 'discharge_date', 'length_of_stay', 'age', 'total_charges']) AS field_name,
        unnest([admission_date_raw, discharge_date_raw, length_of_stay_raw, age_raw, total_charges_raw]) AS sent,
        unnest([admission_date::VARCHAR, discharge_date::VARCHAR, length_of_stay::VARCHAR, age::VARCHAR,
            total_charges::VARCHAR]) AS kept
    FROM {{parsed_staging}}
)
SELECT min(sender) AS facility_name, field_name, count(*) AS staging_rows, count(kept) AS usable_rows,
    count(*) FILTER (kept IS NULL AND coalesce(trim(sent, ' '), '') = '') AS missing_rows,
    staging_rows - usable_rows - missing_rows AS lost_rows,
    (20000 * usable_rows // staging_rows + 1) // 2 / 100 AS pct_usable
FROM fields
GROUP BY sender_key, field_name
