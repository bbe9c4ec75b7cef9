WITH priced AS (
    SELECT facility_id, total_charges,
        avg(total_charges) OVER (PARTITION BY strip_accents(upper(primary_diagnosis)), age_group) AS expected
    FROM {{aged_stays}}
    WHERE facility_id IS NOT NULL AND total_charges IS NOT NULL
)
SELECT facility_id, count(*) AS stays, sum(total_charges)::DECIMAL(22, 2) AS observed_charges,
    sum(expected) AS expected_charges, observed_charges / nullif(expected_charges, 0) AS charges_ratio
FROM priced
GROUP BY facility_id
