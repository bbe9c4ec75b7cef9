SELECT min(primary_diagnosis) AS primary_diagnosis, count(*) AS stays,
    regr_intercept(total_charges, length_of_stay) AS base_charges,
    regr_slope(total_charges, length_of_stay) AS charges_per_day,
    if(min(total_charges) < max(total_charges), regr_r2(total_charges, length_of_stay), NULL) AS r_squared
FROM discharges
WHERE total_charges >= 0 AND length_of_stay >= 0
GROUP BY strip_accents(upper(primary_diagnosis))
HAVING count(*) >= 30 AND min(length_of_stay) < max(length_of_stay)
