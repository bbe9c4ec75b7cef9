WITH in_2022 AS (
    FROM discharges WHERE year(admission_date) = 2022
), in_winter AS (
    FROM discharges WHERE admission_date BETWEEN DATE '2021-11-15' AND DATE '2022-02-15'
)
SELECT 'year_2022' AS period_name, * FROM (WITH discharges AS (FROM in_2022) FROM {{county_burden}})
UNION ALL
SELECT 'winter', * FROM (WITH discharges AS (FROM in_winter) FROM {{county_burden}})
