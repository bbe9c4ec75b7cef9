SELECT source_row_id, gender_raw, gender FROM {{parsed_staging}}
