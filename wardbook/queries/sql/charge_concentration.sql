WITH banded AS (
    SELECT total_charges AS amount,
        ((100 * row_number() OVER (ORDER BY total_charges DESC) - 1) // count(*) OVER () + 1)::INTEGER AS cost_band
    FROM discharges
    WHERE total_charges > 0
)
SELECT cost_band, count(*) AS stays, min(amount) AS min_charges, max(amount) AS max_charges,
    sum(amount)::DECIMAL(22, 2) AS total_charges,
    100 * sum(sum(amount)) OVER (ORDER BY cost_band) / sum(sum(amount)) OVER () AS cumulative_pct
FROM banded
GROUP BY cost_band
