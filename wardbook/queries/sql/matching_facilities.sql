-- Every pair of facilities whose names match, and each facility with itself.
WITH names AS (
    SELECT facility_id AS id, strip_accents(upper(county_code)) AS county,
        regexp_replace(strip_accents(upper(facility_name)), '[^\p{L}\p{Nd}]', '', 'g') AS name,
        regexp_replace(name, '\P{Nd}', '', 'g') AS digits
    FROM facilities
)
SELECT a.id, b.id AS other_id, levenshtein(a.name, b.name) AS edits
FROM names AS a JOIN names AS b USING (county, digits)
WHERE a.id = b.id OR (a.name <> '' AND b.name <> '' AND edits <= 2)
