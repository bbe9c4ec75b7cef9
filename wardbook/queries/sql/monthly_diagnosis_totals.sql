-- Sums and counts per admission month and diagnosis, with charges in cents.
SELECT date_trunc('month', admission_date)::DATE AS admission_month,
    strip_accents(upper(primary_diagnosis)) AS key, min(primary_diagnosis) AS spelling, count(*) AS stays,
    sum((total_charges * 100)::BIGINT) AS cents, count(total_charges) AS charged,
    sum(length_of_stay) AS days, count(length_of_stay) AS timed
FROM discharges
GROUP BY admission_month, key
