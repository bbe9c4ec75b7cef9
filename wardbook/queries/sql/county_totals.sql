SELECT county_name, count(*) AS admissions, sum(total_charges)::DECIMAL(22, 2) AS total_charges
FROM {{located_stays}}
GROUP BY county_name
