WITH labels AS (
    SELECT county_name, dimension_name, coalesce(strip_accents(upper(spelling)), 'UNKNOWN') AS key,
        min(spelling) AS label, count(*) AS admissions
    FROM {{located_stays}} UNPIVOT INCLUDE NULLS (spelling FOR dimension_name IN (gender, race_ethnicity, payer))
    GROUP BY ALL
), totals AS (
    SELECT *, sum(admissions) OVER split AS stays,
        (sum(if(key = 'UNKNOWN', admissions, 0)) OVER split)::BIGINT AS unknown_admissions
    FROM labels
    WINDOW split AS (PARTITION BY county_name, dimension_name)
)
SELECT county_name, dimension_name, label, admissions, unknown_admissions,
    (20000 * admissions // stays + 1) // 2 / 100 AS pct_low,
    (20000 * admissions // (stays - unknown_admissions) + 1) // 2 / 100 AS pct_of_known,
    (20000 * (admissions + unknown_admissions) // stays + 1) // 2 / 100 AS pct_high
FROM totals
WHERE key <> 'UNKNOWN'
