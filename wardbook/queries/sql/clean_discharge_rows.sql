SELECT admission_date, discharge_date, length_of_stay, age, age_group, gender, race_ethnicity,
    primary_diagnosis, payer, total_charges, source_id AS source_row_id
FROM {{parsed_staging}}
