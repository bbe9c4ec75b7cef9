SELECT table_name, column_name, min(value) AS key_value, count(value) AS copies
FROM {{warehouse_values}}
WHERE table_name || '.' || column_name IN (
    'counties.county_code', 'counties.county_name', 'facilities.facility_id', 'facilities.facility_name',
    'payers.payer_code', 'payers.display_name', 'discharges.discharge_id'
)
GROUP BY table_name, column_name, strip_accents(upper(value))
HAVING copies > 1
