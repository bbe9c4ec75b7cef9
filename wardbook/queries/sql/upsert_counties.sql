WITH seeded AS (
    SELECT county_code, county_name, created_at, 'unchanged' AS outcome FROM counties
    UNION ALL
    SELECT 'UNK', 'Unknown', TIMESTAMPTZ '2024-01-01 00:00:00+00', 'inserted'
    WHERE NOT EXISTS (
        FROM counties
        WHERE strip_accents(upper(county_code)) = 'UNK' OR strip_accents(upper(county_name)) = 'UNKNOWN'
    )
), stored AS (
    SELECT *, strip_accents(upper(county_code)) AS code, strip_accents(upper(county_name)) AS name FROM seeded
), per_name AS (
    SELECT *, strip_accents(upper(county_code)) AS code, strip_accents(upper(county_name)) AS name
    FROM {{derive_counties}}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY has_raw_code DESC, county_code) = 1
), offered AS (
    FROM per_name
    WHERE name <> 'UNKNOWN' AND code <> 'UNK'
        AND NOT EXISTS (FROM stored WHERE stored.name = per_name.name AND stored.code <> per_name.code)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY county_name DESC) = 1
)
SELECT stored.county_code,
    if(offered.name <> stored.name, offered.county_name, stored.county_name) AS county_name,
    created_at,
    if(offered.name <> stored.name, 'renamed', outcome) AS outcome
FROM stored LEFT JOIN offered USING (code)
UNION ALL
SELECT county_code, county_name, TIMESTAMPTZ '2024-01-01 00:00:00+00', 'inserted'
FROM offered ANTI JOIN stored USING (code)
