SELECT source_row_id, payer_raw, payer FROM {{parsed_staging}}
