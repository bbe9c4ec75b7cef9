WITH required (table_name, names) AS (
    VALUES ('counties', ['county_code', 'county_name', 'created_at']),
        ('facilities', ['facility_id', 'facility_name', 'county_code', 'created_at']),
        ('payers', ['payer_code', 'display_name', 'created_at']),
        ('discharges', ['discharge_id', 'facility_id', 'created_at'])
), limits (table_name, column_name, longest) AS (
    VALUES ('counties', 'county_code', 10), ('counties', 'county_name', 100),
        ('facilities', 'facility_code', 32), ('facilities', 'facility_name', 255), ('facilities', 'county_code', 10),
        ('payers', 'payer_code', 40), ('payers', 'display_name', 80),
        ('discharges', 'gender', 10), ('discharges', 'race_ethnicity', 50), ('discharges', 'primary_diagnosis', 255),
        ('discharges', 'payer', 40), ('discharges', 'source_row_id', 64)
), rules AS (
    SELECT *, 'max_length' AS rule_name FROM limits
    UNION ALL SELECT table_name, unnest(names), NULL, 'not_null' FROM required
)
SELECT table_name, column_name, rule_name,
    count(cells.column_name) FILTER (if(longest IS NULL, value IS NULL, length(value) > longest)) AS violations
FROM rules LEFT JOIN {{warehouse_values}} AS cells USING (table_name, column_name)
GROUP BY ALL
