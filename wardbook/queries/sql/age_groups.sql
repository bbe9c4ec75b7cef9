-- Each age group with its inclusive bounds.
FROM (VALUES
    ('0–17', -9223372036854775808, 17),
    ('18–29', 18, 29),
    ('30–44', 30, 44),
    ('45–64', 45, 64),
    ('65+', 65, 9223372036854775807)
) AS age_groups (age_group, low, high)
