-- The fact after corrections, a load and an upsert, without the ids, as new stays may get any.
WITH early_rows AS (FROM stg_discharges WHERE batch_no <= 2), late_rows AS (FROM stg_discharges WHERE batch_no > 2),
after_corrections AS MATERIALIZED (
    SELECT corrected.* EXCLUDE (is_changed), facility_id, admission_date, discharge_date, age, gender,
        race_ethnicity, source_row_id
    FROM {{merge_discharge_corrections}} AS corrected JOIN discharges USING (discharge_id)
), after_load AS MATERIALIZED (
    WITH stg_discharges AS (FROM early_rows), discharges AS (FROM after_corrections)
    SELECT * REPLACE (coalesce(discharge_id, 0) AS discharge_id) FROM {{loaded_stays}}
), facilities_after_load AS MATERIALIZED (
    WITH stg_discharges AS (FROM early_rows) FROM {{upsert_facilities}}
), after_upsert AS (
    WITH stg_discharges AS (FROM late_rows), discharges AS (FROM after_load), facilities AS (FROM facilities_after_load)
    FROM {{upserted_stays}}
)
SELECT year(admission_date)::INTEGER AS admission_year, admission_date, discharge_date, length_of_stay, age,
    gender, race_ethnicity, primary_diagnosis, payer, total_charges, source_row_id
FROM after_upsert
