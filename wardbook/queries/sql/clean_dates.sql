SELECT source_row_id, admission_date_raw, discharge_date_raw, admission_date, discharge_date
FROM {{parsed_staging}}
