-- Every parsed staging row with the facility that its name leads to.
WITH names AS (
    SELECT facility_id AS id, strip_accents(upper(facility_name)) AS name FROM facilities
), found AS (
    SELECT *,
        (SELECT min(id) FROM names WHERE name = sender_key) AS by_name,
        (SELECT min(id) FROM names WHERE replace(name, ' ', '') = replace(sender_key, ' ', '')) AS by_letters
    FROM {{parsed_staging}}
)
SELECT *,
    coalesce(by_name, by_letters, (SELECT min(id) FROM names WHERE name = 'UNKNOWN FACILITY')) AS facility_id,
    if(by_name IS NOT NULL, 'name', if(by_letters IS NOT NULL, 'no_spaces', 'fallback')) AS match_tier
FROM found
