WITH staged AS (
    SELECT trim(source_row_id, ' ') AS id, count(*) AS copies FROM stg_discharges WHERE id <> '' GROUP BY id
), stored AS (
    SELECT trim(source_row_id, ' ') AS id, count(*) AS copies, min(discharge_id) AS first_discharge_id
    FROM discharges
    WHERE id <> ''
    GROUP BY id
)
SELECT id AS source_row_id, coalesce(staged.copies, 0) AS staging_rows, coalesce(stored.copies, 0) AS fact_rows,
    if(fact_rows = 0, 'staging_only', if(staging_rows = 0, 'fact_only', 'both')) AS presence,
    presence = 'both' OR staging_rows > 1 AS would_duplicate, first_discharge_id
FROM staged FULL JOIN stored USING (id)
