-- The fact that streaming all of staging fills. The stays may get any ids, and have none here.
SELECT NULL::BIGINT AS discharge_id, facility_id, admission_date, discharge_date, length_of_stay, age,
    age_group, gender, race_ethnicity, primary_diagnosis, payer, total_charges,
    source_id AS source_row_id, received_at
FROM {{resolved_staging}}
