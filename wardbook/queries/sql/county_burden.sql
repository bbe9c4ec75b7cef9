WITH hospitals AS (
    SELECT county_name, facility_id, count(*) AS stays FROM {{located_stays}} GROUP BY ALL
), ratios AS (
    SELECT county_name, sum(stays)::BIGINT AS total_admissions, count(*) AS hospital_count,
        (200 * total_admissions + hospital_count) // (2 * hospital_count) / 100 AS admissions_per_hospital
    FROM hospitals
    GROUP BY county_name
)
SELECT *,
    (SELECT count(*) FROM ratios AS other WHERE other.admissions_per_hospital < own.admissions_per_hospital)
        / greatest(count(*) OVER () - 1, 1) AS burden_percentile
FROM ratios AS own
