WITH no_counties AS (FROM counties LIMIT 0), no_facilities AS (FROM facilities LIMIT 0),
built_counties AS (
    WITH counties AS (FROM no_counties) FROM {{upsert_counties}}
), built_facilities AS (
    WITH counties AS (FROM no_counties), facilities AS (FROM no_facilities) FROM {{upsert_facilities}}
)
FROM (
    WITH counties AS (FROM built_counties), facilities AS (FROM built_facilities),
        discharges AS MATERIALIZED {{resolved_staging}}
    FROM {{publish_dashboard_extracts}}
)
