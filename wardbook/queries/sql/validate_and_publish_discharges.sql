WITH checked AS (
    SELECT discharge_id, concat_ws(',',
        if(facility_id IS NULL, 'facility_missing', NULL),
        if(facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities), 'facility_unknown', NULL),
        if(age NOT BETWEEN 0 AND 120, 'age_range', NULL),
        if(length_of_stay NOT BETWEEN 0 AND 65535, 'stay_range', NULL),
        if(total_charges < 0, 'charges_negative', NULL),
        if(length(gender) > 10 OR length(race_ethnicity) > 50 OR length(primary_diagnosis) > 255
            OR length(payer) > 40 OR length(source_row_id) > 64, 'text_too_long', NULL)
    ) AS failed
    FROM discharges
)
SELECT discharge_id, failed = '' AS is_published, nullif(failed, '') AS failed_rules FROM checked
