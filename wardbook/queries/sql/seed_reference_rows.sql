WITH stored (table_name, member_code, member_name) AS (
    SELECT 'counties', county_code, county_name FROM counties
    UNION ALL SELECT 'facilities', facility_code, facility_name FROM facilities
    UNION ALL SELECT 'payers', payer_code, display_name FROM payers
), offers (dimension, code, name) AS (
    VALUES ('counties', 'UNK', 'Unknown'), ('facilities', 'UNK', 'Unknown Facility')
    UNION SELECT 'payers', payer_code, payer_code FROM {{payer_rules}}
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM offers
WHERE NOT EXISTS (
    FROM stored
    WHERE table_name = dimension AND (
        strip_accents(upper(member_name)) = upper(name)
        OR (dimension <> 'facilities' AND strip_accents(upper(member_code)) = upper(code))
    )
)
