SELECT id AS facility_id, min(other_id) FILTER (pairs.edits = 0) AS standard_facility_id,
    min(other_id) AS canonical_facility_id, arg_min(pairs.edits, other_id)::INTEGER AS edits
FROM {{matching_facilities}} AS pairs
GROUP BY id
