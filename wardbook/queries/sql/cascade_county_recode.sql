WITH codes AS (
    SELECT strip_accents(upper(county_code)) FROM counties
), requests AS (
    SELECT new_county_code, strip_accents(upper(county_code)) AS old_key,
        strip_accents(upper(new_county_code)) AS new_key
    FROM county_changes
    WHERE change_kind = 'rekey'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY old_key)
), accepted AS (
    FROM (FROM requests QUALIFY count(new_key) OVER (PARTITION BY new_key) = 1)
    WHERE old_key IN (FROM codes) AND new_key NOT IN (FROM codes) AND length(new_county_code) <= 10
), referring (table_name, row_key, old_county_code) AS (
    SELECT 'counties', county_code, county_code FROM counties
    UNION ALL SELECT 'facilities', facility_id::VARCHAR, county_code FROM facilities
)
SELECT referring.*, coalesce(new_county_code, old_county_code) AS county_code
FROM referring LEFT JOIN accepted ON old_key = strip_accents(upper(old_county_code))
