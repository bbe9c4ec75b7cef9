WITH complete AS (
    FROM discharges
    WHERE primary_diagnosis IS NOT NULL AND total_charges IS NOT NULL AND length_of_stay IS NOT NULL
), limits AS (
    WITH discharges AS (FROM complete)
    SELECT strip_accents(upper(primary_diagnosis)) AS key, charges_p75 + 1.5 * (charges_p75 - charges_p25) AS fence
    FROM {{diagnosis_charge_percentiles}}
    WHERE admissions >= 30
)
SELECT discharge_id, facility_id, primary_diagnosis, length_of_stay, total_charges, fence::DOUBLE AS charges_limit,
    quantile_disc(length_of_stay, 0.75) OVER (PARTITION BY key) AS los_limit
FROM complete JOIN limits ON key = strip_accents(upper(primary_diagnosis))
QUALIFY total_charges > fence AND length_of_stay <= los_limit
