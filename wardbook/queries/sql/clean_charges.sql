SELECT source_row_id, total_charges_raw, amount AS total_charges FROM {{parsed_staging}}
