WITH RECURSIVE links AS MATERIALIZED {{matching_facilities}}, reached (id, other_id) AS (
    SELECT id, other_id FROM links
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
), clusters AS (
    SELECT id, min(other_id) AS cluster_id FROM reached GROUP BY id
)
SELECT id AS facility_id, cluster_id, facility_name AS cluster_name,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters JOIN facilities ON facilities.facility_id = cluster_id
