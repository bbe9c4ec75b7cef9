WITH nights AS (
    SELECT county_name, facility_id, unnest(range(admission_date, discharge_date, INTERVAL 1 DAY))::DATE AS census_date
    FROM {{located_stays}}
), calendar AS (
    SELECT county_name, unnest(range(DATE '2020-01-01', DATE '2023-01-01', INTERVAL 1 DAY))::DATE AS census_date
    FROM counties
)
SELECT county_name, census_date, count(facility_id) AS patients, count(DISTINCT facility_id) AS active_hospitals,
    (200 * patients // nullif(active_hospitals, 0) + 1) // 2 / 100 AS patients_per_hospital
FROM calendar LEFT JOIN nights USING (county_name, census_date)
GROUP BY county_name, census_date
