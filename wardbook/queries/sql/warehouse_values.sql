-- Every value of the four warehouse tables as text, with its table and column.
SELECT 'counties' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM counties) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'facilities', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM facilities) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'payers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM payers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'discharges', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM discharges) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
