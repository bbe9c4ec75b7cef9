WITH seeded AS (
    SELECT facility_id, facility_code, facility_name, county_code, created_at, false AS is_new FROM facilities
    UNION ALL
    SELECT coalesce(max(facility_id), 0) + 1, 'UNK', 'Unknown Facility', 'UNK',
        TIMESTAMPTZ '2024-01-01 00:00:00+00', true
    FROM facilities
    HAVING count(*) FILTER (strip_accents(upper(facility_name)) = 'UNKNOWN FACILITY') = 0
), stored AS (
    SELECT *, strip_accents(upper(facility_name)) AS name,
        facility_id = min(facility_id) OVER (PARTITION BY name) AS is_first
    FROM seeded
), reported AS (
    SELECT *, strip_accents(upper(facility_name_clean)) AS name
    FROM {{map_facility_county}}
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY upper(county_code_clean) = 'UNK', county_code_clean DESC
    ) = 1
)
SELECT facility_id, facility_code, facility_name,
    coalesce(county_code_clean, stored.county_code) AS county_code, created_at,
    if(is_new, 'inserted', if(county_code_clean <> stored.county_code, 'moved', 'unchanged')) AS outcome
FROM stored LEFT JOIN reported ON reported.name = if(is_first, stored.name, NULL)
UNION ALL
SELECT (SELECT max(facility_id) FROM stored) + row_number() OVER (ORDER BY facility_name_clean),
    NULL, facility_name_clean, county_code_clean, TIMESTAMPTZ '2024-01-01 00:00:00+00', 'inserted'
FROM reported ANTI JOIN stored USING (name)
