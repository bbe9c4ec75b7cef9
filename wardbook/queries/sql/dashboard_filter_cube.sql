WITH viewed AS (
    SELECT 'diagnosis' AS view_name, primary_diagnosis AS spelling, * FROM discharges
    UNION ALL SELECT 'payer', payer, * FROM discharges
    UNION ALL SELECT 'county', county_name, * EXCLUDE (county_name) FROM {{located_stays}}
), keyed AS (
    SELECT *, strip_accents(upper(gender)) AS gender_key, strip_accents(upper(race_ethnicity)) AS race_key
    FROM viewed
), cells AS (
    SELECT view_name, gender_key, race_key,
        grouping(gender_key) = 1 AS all_genders, grouping(race_key) = 1 AS all_races,
        min(gender) AS least_gender, min(race_ethnicity) AS least_race, min(spelling) AS label,
        count(*) AS admissions, sum((total_charges * 100)::BIGINT) AS cents, count(total_charges) AS charged,
        sum(length_of_stay) AS days, count(length_of_stay) AS timed
    FROM keyed
    GROUP BY view_name, strip_accents(upper(spelling)), CUBE (gender_key, race_key)
)
SELECT view_name, all_genders, if(all_genders, NULL, least_gender) AS gender,
    all_races, if(all_races, NULL, least_race) AS race_ethnicity, label, admissions,
    (20000 * admissions // sum(admissions) OVER setting + 1) // 2 / 100 AS pct_of_selection,
    (2 * cents + sign(cents) * charged) // (2 * charged) / 100 AS avg_charges,
    (20 * days + sign(days) * timed) // (2 * timed) / 10 AS avg_los
FROM cells
WINDOW setting AS (PARTITION BY view_name, all_genders, gender_key, all_races, race_key)
