WITH hospitals AS (
    SELECT county_name, facility_id, count(*) AS stays,
        count(*) / sum(count(*)) OVER (PARTITION BY county_name) AS share
    FROM {{located_stays}}
    GROUP BY county_name, facility_id
)
SELECT county_name, sum(stays)::BIGINT AS total_admissions, count(*) AS hospital_count,
    first(facility_id ORDER BY stays DESC, facility_id) AS busiest_facility_id,
    (20000 * max(stays) // total_admissions + 1) // 2 / 100 AS pct_at_busiest,
    1 / sum(share * share) AS effective_hospitals
FROM hospitals
GROUP BY county_name
