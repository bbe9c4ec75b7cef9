SELECT discharge_id, age, age_group FROM {{aged_stays}}
