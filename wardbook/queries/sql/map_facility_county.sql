WITH upserted AS (
    SELECT county_code, strip_accents(upper(county_code)) AS code, strip_accents(upper(county_name)) AS name
    FROM {{upsert_counties}}
), reported AS (
    SELECT trim(facility_name_raw, ' ') AS sender,
        strip_accents(upper(nullif(trim(county_code_raw, ' '), ''))) AS sent_code,
        coalesce(strip_accents(upper(nullif(trim(county_name_raw, ' '), ''))), 'UNKNOWN') AS sent_name
    FROM stg_discharges
    WHERE sender <> ''
), placed AS (
    SELECT min(sender) OVER (PARTITION BY strip_accents(upper(sender))) AS facility_name_clean,
        coalesce(by_code.county_code, by_name.county_code, fallback.county_code, 'UNK') AS county_code_clean
    FROM reported
    LEFT JOIN upserted AS by_code ON by_code.code = sent_code
    LEFT JOIN upserted AS by_name ON by_name.name = sent_name
    LEFT JOIN upserted AS fallback ON fallback.code = 'UNK'
)
SELECT *, count(*) AS staging_rows FROM placed GROUP BY ALL
