-- The broken stays that an upsert and the loading stream write. Their ids are left out.
WITH written AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT 'upsert' AS written_by, * FROM {{upserted_stays}} WHERE outcome IN ('inserted', 'updated')
        UNION ALL BY NAME
        SELECT 'stream' AS written_by, * FROM {{streamed_stays}}
    )
), verdicts AS (
    WITH discharges AS (SELECT * REPLACE (row_no AS discharge_id) FROM written)
    SELECT discharge_id AS row_no, failed_rules FROM {{validate_and_publish_discharges}}
)
SELECT written_by, facility_id, source_row_id, primary_diagnosis, failed_rules
FROM written JOIN verdicts USING (row_no)
WHERE failed_rules IS NOT NULL
