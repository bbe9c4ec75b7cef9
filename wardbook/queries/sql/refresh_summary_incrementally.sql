SELECT admission_month, spelling AS primary_diagnosis, stays AS admissions,
    (cents::DECIMAL(24, 0) * 0.01)::DECIMAL(22, 2) AS total_charges,
    (2 * cents + sign(cents) * charged) // (2 * charged) / 100 AS avg_charges,
    (20 * days + sign(days) * timed) // (2 * timed) / 10 AS avg_los
FROM {{monthly_diagnosis_totals}}
