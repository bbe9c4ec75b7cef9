-- Every staging row with the result of each cleaning rule beside its raw columns.
WITH texts AS (
    SELECT *,
        regexp_replace(trim(admission_date_raw, ' '), '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\1-\2') AS iso_in,
        regexp_replace(trim(discharge_date_raw, ' '), '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\1-\2') AS iso_out,
        try_cast(regexp_extract(length_of_stay_raw, '^[[:space:]]*([+-]?\d+)', 1) AS BIGINT) AS days_sent,
        try_cast(regexp_extract(age_raw, '^[[:space:]]*([+-]?\d+)', 1) AS BIGINT) AS years,
        strip_accents(upper(trim(gender_raw, ' '))) AS gender_key,
        strip_accents(upper(trim(race_ethnicity_raw, ' '))) AS race_key,
        strip_accents(upper(trim(payer_raw, ' '))) AS payer_key,
        trim(regexp_replace(total_charges_raw, '[$,]', '', 'g'), ' ') AS amount_text
    FROM stg_discharges
), typed AS (
    SELECT *,
        if(regexp_full_match(iso_in, '\d{4}-\d\d?-\d\d?') AND iso_in[:4] <> '0000',
            try_cast(iso_in AS DATE), NULL) AS admission_date,
        if(regexp_full_match(iso_out, '\d{4}-\d\d?-\d\d?') AND iso_out[:4] <> '0000',
            try_cast(iso_out AS DATE), NULL) AS discharge_date,
        CASE
            WHEN days_sent BETWEEN 1 AND 65535 THEN 'raw'
            WHEN discharge_date - admission_date <= 65535 THEN 'dates'
            ELSE 'none'
        END AS stay_source,
        if(regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(round(try_cast(amount_text AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)), NULL) AS amount
    FROM texts
)
SELECT *,
    CASE stay_source
        WHEN 'raw' THEN days_sent
        WHEN 'dates' THEN greatest(discharge_date - admission_date, 0)
    END::INTEGER AS length_of_stay,
    if(years BETWEEN 0 AND 120, years, NULL)::INTEGER AS age,
    (SELECT age_group FROM {{age_groups}} WHERE years BETWEEN low AND high) AS age_group,
    coalesce(MAP {
        'M': 'Male', 'MALE': 'Male', 'F': 'Female', 'FEMALE': 'Female',
        'O': 'Other', 'OTHER': 'Other', 'NON-BINARY': 'Other', 'NONBINARY': 'Other'
    }[gender_key], 'Unknown') AS gender,
    coalesce(
        (SELECT arg_min(label, priority) FROM {{race_rules}} WHERE priority > 0 AND contains(race_key, pattern)),
        if(trim(race_ethnicity_raw, ' ') <> '', 'Other', 'Unknown')
    ) AS race_ethnicity,
    nullif(trim(primary_diagnosis_raw, ' '), '') AS primary_diagnosis,
    coalesce((SELECT payer_code FROM {{payer_rules}} WHERE raw_label = payer_key), 'Other') AS payer,
    if(amount >= 0, amount, NULL) AS total_charges,
    nullif(trim(source_row_id, ' '), '') AS source_id,
    nullif(trim(facility_name_raw, ' '), '') AS sender,
    strip_accents(upper(sender)) AS sender_key
FROM typed
