SELECT year(admission_date)::INTEGER AS admission_year, gender, race_ethnicity, count(*) AS stays,
    min(admission_date) AS first_admission, max(admission_date) AS last_admission,
    sum(total_charges)::DECIMAL(22, 2) AS total_charges
FROM discharges
GROUP BY ALL
