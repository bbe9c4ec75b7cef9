-- Every diagnosis with its averages, rounded in whole numbers, and its rank by admissions.
WITH totals AS (
    SELECT min(spelling) AS spelling, sum(COLUMNS('stays|cents|charged|days|timed'))
    FROM {{monthly_diagnosis_totals}}
    GROUP BY key
)
SELECT spelling AS primary_diagnosis, stays::BIGINT AS total_admissions,
    (2 * cents + sign(cents) * charged) // (2 * charged) / 100 AS avg_charges,
    (20 * days + sign(days) * timed) // (2 * timed) / 10 AS avg_los,
    rank() OVER (ORDER BY stays DESC) AS diagnosis_rank
FROM totals
