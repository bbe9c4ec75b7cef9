SELECT primary_diagnosis, total_admissions AS admissions, avg_charges, avg_los,
    if(avg_charges IS NULL, NULL, rank() OVER (ORDER BY avg_charges DESC NULLS LAST)) AS charges_rank,
    if(avg_los IS NULL, NULL, rank() OVER (ORDER BY avg_los DESC NULLS LAST)) AS los_rank
FROM {{ranked_diagnoses}}
WHERE total_admissions >= 5
