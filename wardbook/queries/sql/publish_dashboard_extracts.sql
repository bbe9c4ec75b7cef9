SELECT extract_name, label_1, label_2, admissions, avg_charges, avg_los, diagnosis_rank, hospital_count,
    admissions_per_hospital, burden_percentile, pct_of_total
FROM (
    SELECT 'diagnosis_ranking' AS extract_name, primary_diagnosis AS label_1, total_admissions AS admissions, *
    FROM {{diagnosis_ranking}}
    UNION ALL BY NAME
    SELECT 'county_burden' AS extract_name, county_name AS label_1, total_admissions AS admissions, *
    FROM {{county_burden}}
    UNION ALL BY NAME
    SELECT 'demographic_breakdown' AS extract_name, gender AS label_1, race_ethnicity AS label_2, *
    FROM {{demographic_breakdown}}
    UNION ALL BY NAME
    SELECT 'payer_mix' AS extract_name, payer AS label_1, * FROM {{payer_mix}}
    UNION ALL BY NAME
    SELECT 'top_diagnoses_by_county' AS extract_name, county_name AS label_1, primary_diagnosis AS label_2, *
    FROM {{top_diagnoses_by_county}}
)
