SELECT min(gender) AS gender, min(race_ethnicity) AS race_ethnicity, count(*) AS admissions,
    (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS pct_of_total
FROM discharges
GROUP BY strip_accents(upper(gender)), strip_accents(upper(race_ethnicity))
