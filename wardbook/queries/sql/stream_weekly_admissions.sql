SELECT date_trunc('week', admission_date)::DATE AS week_start, payer, count(*) AS admissions,
    sum(total_charges)::DECIMAL(22, 2) AS total_charges,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - admission_date > 60) AS late_rows
FROM {{parsed_staging}}
WHERE admission_date IS NOT NULL
GROUP BY ALL
