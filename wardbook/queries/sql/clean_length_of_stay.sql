SELECT source_row_id, length_of_stay_raw, length_of_stay, stay_source FROM {{parsed_staging}}
