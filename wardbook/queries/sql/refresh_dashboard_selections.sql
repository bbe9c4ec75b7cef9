WITH after_load AS MATERIALIZED (SELECT * EXCLUDE (facility_name, county_code) FROM {{loaded_stays}}),
counties_after_load AS MATERIALIZED {{upsert_counties}},
facilities_after_load AS MATERIALIZED {{upsert_facilities}}
FROM (
    WITH counties AS (FROM counties_after_load), facilities AS (FROM facilities_after_load)
    (
        WITH discharges AS (FROM after_load)
        SELECT 'all' AS selection_name, * FROM {{publish_dashboard_extracts}}
    ) UNION ALL (
        WITH discharges AS (FROM after_load WHERE year(admission_date) = 2023)
        SELECT 'year_2023', * FROM {{publish_dashboard_extracts}}
    ) UNION ALL (
        WITH discharges AS (
            FROM after_load
            WHERE gender = 'Female' AND race_ethnicity IN ('Black/African American', 'Hispanic/Latino')
                AND admission_date BETWEEN DATE '2022-11-15' AND DATE '2023-02-15'
        )
        SELECT 'winter_cohort', * FROM {{publish_dashboard_extracts}}
    )
)
