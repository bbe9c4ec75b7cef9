WITH selection AS (
    FROM discharges WHERE gender = 'Female' AND race_ethnicity IN ('Black/African American', 'Hispanic/Latino')
)
FROM (WITH discharges AS (FROM selection) FROM {{ranked_diagnoses}})
