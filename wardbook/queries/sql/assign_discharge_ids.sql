SELECT (SELECT coalesce(max(discharge_id), 0) FROM discharges)
        + row_number() OVER (ORDER BY received_at, source_row_id NULLS FIRST) AS discharge_id,
    received_at, source_row_id
FROM stg_discharges
