SELECT source_id AS source_row_id, primary_diagnosis_raw, primary_diagnosis FROM {{parsed_staging}}
