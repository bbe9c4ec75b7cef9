WITH merged AS (
    SELECT after.*, created_at, updated_at,
        (after.length_of_stay, after.primary_diagnosis, after.payer, after.total_charges) IS DISTINCT FROM
        (before.length_of_stay, before.primary_diagnosis, before.payer, before.total_charges) AS is_changed
    FROM {{stream_apply_corrections}} AS after JOIN discharges AS before USING (discharge_id)
)
SELECT discharge_id, length_of_stay, primary_diagnosis, payer, total_charges, created_at,
    if(is_changed, TIMESTAMPTZ '2024-01-01 00:00:00+00', updated_at) AS updated_at, is_changed
FROM merged
