SELECT county_name, min(stay.primary_diagnosis) AS primary_diagnosis, count(*) AS admissions
FROM {{located_stays}} AS stay
GROUP BY county_name, strip_accents(upper(stay.primary_diagnosis))
QUALIFY row_number() OVER (
    PARTITION BY county_name ORDER BY count(*) DESC, min(stay.primary_diagnosis) NULLS FIRST
) <= 5
