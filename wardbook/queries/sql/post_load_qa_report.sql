WITH stays_after AS {{loaded_stays}}, facilities_after AS {{upsert_facilities}}
FROM (
    WITH discharges AS (FROM stays_after), facilities AS (FROM facilities_after)
    FROM {{qa_row_counts}}
    UNION ALL FROM {{qa_unknown_counts}} UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
    UNION ALL FROM {{qa_facility_coverage}} UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
)
