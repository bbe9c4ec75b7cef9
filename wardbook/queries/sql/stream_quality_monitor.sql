WITH windowed AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE - unnest(range(7))::INTEGER AS window_start
    FROM {{parsed_staging}}
)
SELECT window_start, count(*) AS staging_rows,
    count(*) FILTER (gender = 'Unknown') AS unknown_gender,
    count(*) FILTER (race_ethnicity = 'Unknown') AS unknown_race_eth,
    count(*) - count(primary_diagnosis) AS null_primary_dx,
    count(*) FILTER (payer = 'Unknown') AS unknown_payer,
    count(*) FILTER (admission_date IS NULL OR age IS NULL OR total_charges IS NULL) AS unusable_rows,
    unusable_rows > 0.15 * staging_rows AS is_alert
FROM windowed
GROUP BY window_start
