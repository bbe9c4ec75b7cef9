-- The fact after loading all of staging. New stays may get any ids, and have none here.
WITH upserted_facilities AS {{upsert_facilities}}, appended AS (
    WITH facilities AS (FROM upserted_facilities) FROM {{resolved_staging}}
), stays AS (
    SELECT repaired.* EXCLUDE (values_nulled), false AS is_new,
        stay.* EXCLUDE (discharge_id, length_of_stay, age, total_charges, updated_at)
    FROM discharges AS stay JOIN {{repair_out_of_range}} AS repaired USING (discharge_id)
    UNION ALL BY NAME
    SELECT true AS is_new, facility_id, admission_date, discharge_date, length_of_stay, age, age_group,
        gender, race_ethnicity, primary_diagnosis, payer, total_charges, source_id AS source_row_id,
        TIMESTAMPTZ '2024-01-01 00:00:00+00' AS created_at
    FROM appended
)
SELECT discharge_id, is_new, facility_id, facility_name, county_code, admission_date, discharge_date,
    length_of_stay, age, age_group, gender, race_ethnicity, primary_diagnosis, payer, total_charges,
    source_row_id, stays.created_at, updated_at
FROM stays LEFT JOIN upserted_facilities USING (facility_id)
