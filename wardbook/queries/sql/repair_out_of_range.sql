WITH repaired AS (
    SELECT discharge_id, updated_at,
        if(length_of_stay >= 0, length_of_stay, NULL) AS days,
        if(age BETWEEN 0 AND 120, age, NULL) AS years,
        if(total_charges >= 0, total_charges, NULL) AS amount,
        (days IS DISTINCT FROM length_of_stay)::INTEGER + (years IS DISTINCT FROM age)::INTEGER
            + (amount IS DISTINCT FROM total_charges)::INTEGER AS values_nulled
    FROM discharges
)
SELECT discharge_id, days AS length_of_stay, years AS age, amount AS total_charges,
    if(values_nulled > 0, TIMESTAMPTZ '2024-01-01 00:00:00+00', updated_at) AS updated_at, values_nulled
FROM repaired
