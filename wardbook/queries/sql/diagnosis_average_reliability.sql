SELECT county_name, min(primary_diagnosis) AS primary_diagnosis, count(*) AS charged_stays,
    avg(total_charges) AS avg_charges, stddev_samp(total_charges) / sqrt(count(*)) AS std_error,
    charged_stays < 30 OR std_error > abs(avg_charges) / 10 AS is_unstable
FROM {{located_stays}}
WHERE total_charges IS NOT NULL
GROUP BY county_name, strip_accents(upper(primary_diagnosis))
