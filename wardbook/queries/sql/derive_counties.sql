WITH reported AS (
    SELECT nullif(trim(county_code_raw, ' '), '') AS sent_code,
        nullif(trim(county_name_raw, ' '), '') AS sent_name,
        coalesce(sent_code, replace(upper(sent_name), ' ', '')[:6], 'UNK') AS code,
        coalesce(sent_name, 'Unknown') AS name
    FROM stg_discharges
)
SELECT min(code) AS county_code, min(name) AS county_name, count(sent_code) > 0 AS has_raw_code,
    count(*) AS staging_rows
FROM reported
GROUP BY strip_accents(upper(code)), strip_accents(upper(name))
