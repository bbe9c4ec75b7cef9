FROM {{ranked_diagnoses}} ORDER BY total_admissions DESC, primary_diagnosis NULLS FIRST LIMIT 50
