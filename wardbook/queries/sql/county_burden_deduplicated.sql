WITH ratios AS (
    SELECT county_name, count(*) AS total_admissions, count(DISTINCT facility_id) AS listed_hospitals,
        count(DISTINCT canonical_facility_id) AS hospital_count,
        (200 * total_admissions + hospital_count) // (2 * hospital_count) / 100 AS admissions_per_hospital
    FROM {{located_stays}} JOIN {{dedupe_facilities}} USING (facility_id)
    GROUP BY county_name
)
SELECT *,
    (SELECT count(*) FROM ratios AS other WHERE other.admissions_per_hospital < own.admissions_per_hospital)
        / greatest(count(*) OVER () - 1, 1) AS burden_percentile
FROM ratios AS own
