SELECT min(payer) AS payer, count(*) AS admissions,
    (20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100 AS pct_of_total
FROM discharges
GROUP BY strip_accents(upper(payer))
