SELECT sum(if(strip_accents(upper(gender)) = 'UNKNOWN', 1, 0))::BIGINT AS unknown_gender,
    sum(if(strip_accents(upper(race_ethnicity)) = 'UNKNOWN', 1, 0))::BIGINT AS unknown_race_eth,
    nullif(count(*), 0) - count(primary_diagnosis) AS null_primary_dx,
    sum(if(strip_accents(upper(payer)) = 'UNKNOWN', 1, 0))::BIGINT AS unknown_payer
FROM discharges
