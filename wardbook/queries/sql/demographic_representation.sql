WITH people AS (
    SELECT county_code, census_year, race_ethnicity, sum(coalesce(residents, 0))::BIGINT AS residents
    FROM county_population
    GROUP BY ALL
), admitted AS (
    SELECT county_code, year(admission_date) AS census_year, race_ethnicity, discharge_id
    FROM discharges JOIN facilities USING (facility_id)
), counted AS (
    SELECT people.*, count(discharge_id) AS admissions
    FROM people LEFT JOIN admitted USING (county_code, census_year, race_ethnicity)
    GROUP BY ALL
)
SELECT *, admissions / nullif(sum(admissions) OVER county_year, 0) AS admission_share,
    residents / nullif(sum(residents) OVER county_year, 0) AS resident_share,
    admission_share / nullif(resident_share, 0) AS representation_ratio
FROM counted
WINDOW county_year AS (PARTITION BY county_code, census_year)
