WITH keyed AS (
    SELECT *, strip_accents(upper(primary_diagnosis)) AS diagnosis_key,
        strip_accents(upper(gender)) AS gender_key, strip_accents(upper(race_ethnicity)) AS race_key
    FROM discharges
), compared AS (
    SELECT *, avg(total_charges) OVER diagnosis AS usual_charges, avg(length_of_stay) OVER diagnosis AS usual_days,
        count(*) OVER diagnosis * count(*) OVER (PARTITION BY gender_key, race_key) / count(*) OVER () AS expected
    FROM keyed
    WINDOW diagnosis AS (PARTITION BY diagnosis_key)
)
SELECT min(primary_diagnosis) AS primary_diagnosis, min(gender) AS gender, min(race_ethnicity) AS race_ethnicity,
    count(*) AS admissions, min(expected) AS expected_admissions, count(*) / min(expected) AS admission_ratio,
    avg(total_charges) / nullif(min(usual_charges), 0) AS charges_ratio,
    avg(length_of_stay) / nullif(min(usual_days), 0) AS los_ratio
FROM compared
GROUP BY diagnosis_key, gender_key, race_key
