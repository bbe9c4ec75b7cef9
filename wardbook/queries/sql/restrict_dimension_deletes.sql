WITH requests (table_name, change_id, is_found, referring) AS (
    SELECT 'facilities', change_id, facility_id IN (SELECT facility_id FROM facilities),
        (SELECT count(*) FROM discharges WHERE discharges.facility_id = request.facility_id)
    FROM facility_changes AS request
    WHERE change_kind = 'delete'
    UNION ALL
    SELECT 'counties', change_id, code IN (SELECT strip_accents(upper(county_code)) FROM counties),
        (SELECT count(*) FROM facilities WHERE strip_accents(upper(facilities.county_code)) = code)
    FROM (SELECT *, strip_accents(upper(county_code)) AS code FROM county_changes)
    WHERE change_kind = 'delete'
)
SELECT table_name, change_id, if(is_found, if(referring > 0, 'blocked', 'deleted'), 'not_found') AS outcome,
    if(is_found, referring, 0) AS referring_rows
FROM requests
