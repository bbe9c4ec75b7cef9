SELECT source_row_id, race_ethnicity_raw, race_ethnicity FROM {{parsed_staging}}
