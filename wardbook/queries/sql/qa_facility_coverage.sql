WITH fallback AS (
    SELECT min(facility_id) FROM facilities WHERE strip_accents(upper(facility_name)) = 'UNKNOWN FACILITY'
)
SELECT count(*) AS discharges_rows, nullif(count(*), 0) - count(facility_id) AS null_facility_id,
    sum(if(facility_id = (FROM fallback), 1, 0))::BIGINT AS unknown_facility_rows
FROM discharges
