-- Substrings for each race or ethnicity. Rules of negative priority are the extension.
FROM (VALUES
    (-4, 'BLACK', 'Black/African American'),
    (-4, 'AFRICAN AMERICAN', 'Black/African American'),
    (-3, 'NON-HISPANIC WHITE', 'White'),
    (-3, 'CAUCASIAN', 'White'),
    (-2, 'LATINO', 'Hispanic/Latino'),
    (-1, 'HAWAII', 'Native Hawaiian/Other Pacific Islander'),
    (1, 'BLACK', 'Black/African American'),
    (2, 'HISP', 'Hispanic/Latino'),
    (3, 'ASIAN', 'Asian'),
    (4, 'WHITE', 'White'),
    (5, 'NATIVE', 'American Indian/Alaska Native'),
    (5, 'AMERICAN INDIAN', 'American Indian/Alaska Native'),
    (6, 'PACIFIC', 'Native Hawaiian/Other Pacific Islander'),
    (6, 'HAWAII', 'Native Hawaiian/Other Pacific Islander')
) AS race_rules (priority, pattern, label)
