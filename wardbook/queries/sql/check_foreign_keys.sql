SELECT 'facility_county' AS relation_name, facility_id AS child_id, county_code AS missing_key
FROM facilities
WHERE strip_accents(upper(county_code)) NOT IN (SELECT strip_accents(upper(county_code)) FROM counties)
UNION ALL
SELECT 'discharge_facility', discharge_id, facility_id::VARCHAR
FROM discharges
WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities)
UNION ALL
SELECT 'discharge_payer', discharge_id, payer
FROM discharges
WHERE payer IS NOT NULL AND strip_accents(upper(payer)) NOT IN (SELECT strip_accents(upper(payer_code)) FROM payers)
