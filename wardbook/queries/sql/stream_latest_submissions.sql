SELECT * EXCLUDE (batch_no), min(received_at) OVER stay AS first_received_at, count(*) OVER stay AS submissions
FROM (SELECT * REPLACE (trim(source_row_id, ' ') AS source_row_id) FROM stg_discharges)
WHERE source_row_id <> ''
WINDOW stay AS (PARTITION BY source_row_id)
QUALIFY row_number() OVER (
    PARTITION BY source_row_id
    ORDER BY received_at DESC, county_code_raw DESC, county_name_raw DESC, facility_name_raw DESC,
        admission_date_raw DESC, discharge_date_raw DESC, length_of_stay_raw DESC, age_raw DESC, gender_raw DESC,
        race_ethnicity_raw DESC, primary_diagnosis_raw DESC, payer_raw DESC, total_charges_raw DESC
) = 1
