SELECT strip_accents(upper(trim(primary_diagnosis_raw, ' '))) AS diagnosis_key, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM stg_discharges
WHERE trim(primary_diagnosis_raw, ' ') <> ''
GROUP BY diagnosis_key
QUALIFY 500 * estimated_rows >= total_rows
