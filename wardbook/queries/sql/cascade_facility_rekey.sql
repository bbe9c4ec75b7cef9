WITH requests AS (
    FROM facility_changes
    WHERE change_kind = 'rekey'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY facility_id)
), accepted AS (
    FROM (FROM requests QUALIFY count(new_facility_id) OVER (PARTITION BY new_facility_id) = 1)
    WHERE facility_id IN (SELECT facility_id FROM facilities)
        AND new_facility_id NOT IN (SELECT facility_id FROM facilities)
), referring (table_name, row_id, old_facility_id) AS (
    SELECT 'facilities', facility_id, facility_id FROM facilities
    UNION ALL SELECT 'discharges', discharge_id, facility_id FROM discharges
)
SELECT referring.*, coalesce(new_facility_id, old_facility_id) AS facility_id
FROM referring LEFT JOIN accepted ON accepted.facility_id = old_facility_id
