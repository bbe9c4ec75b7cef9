WITH sorted AS (
    SELECT min(primary_diagnosis) AS spelling, count(*) AS admissions,
        list(total_charges ORDER BY total_charges) FILTER (total_charges IS NOT NULL) AS charges,
        list(length_of_stay ORDER BY length_of_stay) FILTER (length_of_stay IS NOT NULL) AS days
    FROM discharges
    GROUP BY strip_accents(upper(primary_diagnosis))
)
SELECT spelling AS primary_diagnosis, admissions,
    charges[(25 * len(charges) + 99) // 100] AS charges_p25,
    charges[(50 * len(charges) + 99) // 100] AS charges_p50,
    charges[(75 * len(charges) + 99) // 100] AS charges_p75,
    charges[(95 * len(charges) + 99) // 100] AS charges_p95,
    days[(50 * len(days) + 99) // 100] AS los_p50
FROM sorted
