WITH cells AS (
    SELECT county_name, strip_accents(upper(primary_diagnosis)) AS diagnosis,
        min(primary_diagnosis) AS spelling, count(*) AS stays, if(stays < 11, stays, 0) AS hidden
    FROM {{located_stays}}
    GROUP BY county_name, diagnosis
), totals AS (
    SELECT strip_accents(upper(primary_diagnosis)) AS totalled, count(*) AS total FROM discharges GROUP BY ALL
), flagged AS (
    SELECT *, stays < 11
        OR row_number() OVER least_in_county = 1 AND sum(hidden) OVER in_county BETWEEN 1 AND 10
        OR row_number() OVER least_of_diagnosis = 1 AND (
            sum(hidden) OVER of_diagnosis BETWEEN 1 AND 10
            OR total - sum(stays - hidden) OVER of_diagnosis BETWEEN 1 AND 10) AS is_pooled
    FROM cells JOIN totals ON diagnosis IS NOT DISTINCT FROM totalled
    WINDOW in_county AS (PARTITION BY county_name),
        of_diagnosis AS (PARTITION BY diagnosis),
        least_in_county AS (PARTITION BY county_name ORDER BY stays < 11, stays, spelling NULLS FIRST),
        least_of_diagnosis AS (PARTITION BY diagnosis ORDER BY stays < 11, stays, county_name)
)
SELECT county_name, is_pooled, if(is_pooled, NULL, spelling) AS primary_diagnosis,
    if(sum(stays) >= 11, sum(stays), NULL)::BIGINT AS admissions
FROM flagged
GROUP BY ALL
