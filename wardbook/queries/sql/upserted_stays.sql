-- The fact after loading staging by source id. New stays may get any ids, and have none here.
WITH winners AS {{stream_latest_submissions}}, sent AS (
    WITH stg_discharges AS (FROM winners)
    SELECT source_id AS source_row_id,
        struct_pack(facility_id, admission_date, discharge_date, length_of_stay, age, gender,
            race_ethnicity, primary_diagnosis, payer, total_charges) AS after
    FROM {{resolved_staging}}
), stored AS (
    SELECT discharge_id, source_row_id, updated_at,
        struct_pack(facility_id, admission_date, discharge_date, length_of_stay, age, gender,
            race_ethnicity, primary_diagnosis, payer, total_charges) AS before
    FROM discharges
), merged AS (
    SELECT *,
        CASE
            WHEN discharge_id IS NULL THEN 'inserted'
            WHEN after IS NULL THEN 'untouched'
            WHEN after IS DISTINCT FROM before THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM stored FULL JOIN sent USING (source_row_id)
)
SELECT discharge_id, unnest(coalesce(after, before)), source_row_id,
    if(outcome = 'updated', TIMESTAMPTZ '2024-01-01 00:00:00+00', updated_at) AS updated_at, outcome
FROM merged
