WITH seen AS (
    SELECT strip_accents(upper(trim(payer_raw, ' '))) AS key, min(upper(trim(payer_raw, ' '))) AS spelling,
        count(*) AS carried
    FROM stg_discharges
    WHERE trim(payer_raw, ' ') <> ''
    GROUP BY key
)
SELECT coalesce(rules.raw_label, spelling) AS raw_label, coalesce(rules.payer_code, 'Other') AS payer_code,
    rules.payer_code IS NOT NULL AS is_rule, coalesce(carried, 0) AS staging_rows
FROM {{payer_rules}} AS rules FULL JOIN seen ON key = rules.raw_label
