SELECT source_row_id, facility_name_raw, facility_id, match_tier FROM {{resolved_staging}}
