SELECT county_name, total_admissions, hospital_count, admissions_per_hospital AS adm_per_hosp
FROM {{county_burden}}
ORDER BY admissions_per_hospital DESC, county_name
LIMIT 10
