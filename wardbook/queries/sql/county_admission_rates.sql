WITH bands AS (
    SELECT county_code, census_year, age_band, sum(coalesce(residents, 0)) AS people,
        sum(people) OVER (PARTITION BY census_year, age_band)
            / nullif(sum(people) OVER (PARTITION BY census_year), 0) AS weight
    FROM county_population
    GROUP BY county_code, census_year, age_band
), admitted AS (
    SELECT county_code AS code, year(admission_date) AS admission_year, age_group
    FROM {{aged_stays}} JOIN facilities USING (facility_id)
), counted AS (
    SELECT bands.*, count(code) AS in_county, count(code) FILTER (age_group = age_band) AS in_band
    FROM bands LEFT JOIN admitted ON code = county_code AND admission_year = census_year
    GROUP BY ALL
)
SELECT county_code, census_year, sum(people)::BIGINT AS residents, in_county AS admissions,
    if(residents > 0, 100000 * in_county / residents, NULL) AS crude_rate,
    sum(100000 * in_band / people * weight) FILTER (people > 0) AS age_adjusted_rate
FROM counted
GROUP BY county_code, census_year, in_county
