-- The stays that have a listed facility and county, with that county's name.
SELECT stay.*, county.county_name
FROM discharges AS stay
JOIN facilities AS facility USING (facility_id)
JOIN counties AS county
    ON strip_accents(upper(county.county_code)) = strip_accents(upper(facility.county_code))
