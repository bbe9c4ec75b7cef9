WITH months AS (
    SELECT county_name, date_trunc('month', admission_date)::DATE AS admission_month, count(*) AS admissions
    FROM {{located_stays}}
    WHERE admission_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT own.*,
        sum(if(other.admission_month = own.admission_month - INTERVAL 1 YEAR, other.admissions, 0)) AS before,
        sum(other.admissions) - before AS within_year
    FROM months AS own JOIN months AS other USING (county_name)
    WHERE datediff('month', other.admission_month, own.admission_month) BETWEEN 0 AND 12
    GROUP BY own.county_name, own.admission_month, own.admissions
)
SELECT county_name, admission_month, admissions, before::BIGINT AS prior_year_admissions,
    (20000 * (admissions - before) + sign(admissions - before) * before) // nullif(2 * before, 0) / 100 AS pct_change,
    within_year::BIGINT AS trailing_12_months
FROM compared
