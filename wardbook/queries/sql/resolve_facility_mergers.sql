WITH RECURSIVE successors AS (
    SELECT facility_id AS id, arg_max(new_facility_id, change_id) AS successor
    FROM facility_changes
    WHERE change_kind = 'merge' AND facility_id <> new_facility_id
        AND facility_id IN (SELECT facility_id FROM facilities)
        AND new_facility_id IN (SELECT facility_id FROM facilities)
    GROUP BY facility_id
), reached (id, other_id) AS (
    SELECT id, successor FROM successors
    UNION
    SELECT reached.id, successor FROM reached JOIN successors ON successors.id = other_id
), ends AS (
    SELECT id,
        min(other_id) FILTER (other_id NOT IN (SELECT id FROM successors)) AS last_id,
        min(other_id) FILTER (other_id IN (SELECT id FROM reached WHERE id = other_id)) AS loop_id
    FROM reached
    GROUP BY id
), members AS (
    SELECT facility_id, coalesce(last_id, loop_id, facility_id) AS surviving_facility_id,
        loop_id IS NOT NULL AS ends_in_loop,
        (SELECT count(*) FROM discharges WHERE discharges.facility_id = facilities.facility_id) AS own_admissions
    FROM facilities LEFT JOIN ends ON id = facility_id
)
SELECT *, count(*) OVER merged AS system_facilities, (sum(own_admissions) OVER merged)::BIGINT AS system_admissions
FROM members
WINDOW merged AS (PARTITION BY surviving_facility_id)
