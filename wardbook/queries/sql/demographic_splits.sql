SELECT dimension_name, min(spelling) AS label, count(*) AS admissions,
    (20000 * count(*) // (SELECT count(*) FROM discharges) + 1) // 2 / 100 AS pct_of_total
FROM {{aged_stays}} UNPIVOT INCLUDE NULLS (spelling FOR dimension_name IN (gender, race_ethnicity, age_group))
GROUP BY dimension_name, strip_accents(upper(spelling))
