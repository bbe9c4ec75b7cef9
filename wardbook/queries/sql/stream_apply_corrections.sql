WITH winners AS (
    FROM discharge_corrections
    QUALIFY row_number() OVER (PARTITION BY discharge_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT discharge_id, length_of_stay, primary_diagnosis, payer, total_charges, correction_id, corrected_at
FROM winners SEMI JOIN discharges USING (discharge_id)
UNION ALL
SELECT discharge_id, length_of_stay, primary_diagnosis, payer, total_charges, NULL, NULL
FROM discharges ANTI JOIN winners USING (discharge_id)
