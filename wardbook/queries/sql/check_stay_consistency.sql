WITH stays AS (
    SELECT *, discharge_date - admission_date AS nights, make_timestamp(epoch_us(created_at))::DATE AS loaded
    FROM discharges
), rules AS (
    SELECT unnest(['dates_reversed', 'length_contradicts_dates', 'discharged_after_load',
        'admitted_long_before_load']) AS rule_name
), checked AS (
    FROM (
        SELECT discharge_id, nights < 0 AS dates_reversed,
            if(nights >= 0, length_of_stay - nights NOT IN (0, 1), NULL) AS length_contradicts_dates,
            discharge_date > loaded AS discharged_after_load,
            admission_date < loaded - INTERVAL 10 YEAR AS admitted_long_before_load
        FROM stays
    ) UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (discharge_id))))
)
SELECT rule_name, count(is_broken) AS checked_rows, count(*) FILTER (is_broken) AS violations,
    min(discharge_id) FILTER (is_broken) AS first_discharge_id
FROM rules LEFT JOIN checked USING (rule_name)
GROUP BY rule_name
