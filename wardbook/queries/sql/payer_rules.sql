-- Whole raw labels for each payer category.
SELECT payer_code, unnest(labels) AS raw_label
FROM (VALUES
    ('Medicare', ['MEDICARE']),
    ('Medicaid', ['MEDICAID']),
    ('Commercial', ['COMMERCIAL', 'PRIVATE', 'BLUE CROSS', 'HMO']),
    ('Other', ['SELF PAY', 'SELF-PAY', 'OTHER']),
    ('Unknown', ['UNKNOWN'])
) AS payer_rules (payer_code, labels)
