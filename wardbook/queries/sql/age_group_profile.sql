WITH totals AS (
    SELECT age_group, count(*) AS admissions, sum(total_charges)::DECIMAL(22, 2) AS charges,
        (charges * 100)::HUGEINT AS cents, count(total_charges) AS charged
    FROM {{aged_stays}}
    GROUP BY age_group
)
SELECT age_group, admissions, (20000 * admissions // sum(admissions) OVER () + 1) // 2 / 100 AS pct_of_total,
    charges AS total_charges, (2 * cents + sign(cents) * charged) // (2 * charged) / 100 AS avg_charges
FROM totals
