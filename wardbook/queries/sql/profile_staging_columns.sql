WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY batch_no, column_name, value) AS frequency
    FROM (SELECT * EXCLUDE (received_at) FROM stg_discharges)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
)
SELECT batch_no, column_name, count(*) AS staging_rows, count(*) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, nullif(max(frequency), 0) AS top_value_rows
FROM cells
GROUP BY batch_no, column_name
