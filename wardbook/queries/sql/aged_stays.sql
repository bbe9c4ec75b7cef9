-- Every stay with the group of its stored age.
SELECT stay.*, groups.age_group
FROM discharges AS stay
LEFT JOIN {{age_groups}} AS groups ON age BETWEEN low AND high
