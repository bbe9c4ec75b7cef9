SELECT source_row_id, age_raw, age, age_group FROM {{parsed_staging}}
