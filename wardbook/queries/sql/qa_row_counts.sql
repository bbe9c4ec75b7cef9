SELECT unnest(['staging_rows', 'fact_rows_loaded']) AS metric,
    unnest([(SELECT count(*) FROM stg_discharges), (SELECT count(*) FROM discharges)]) AS value
