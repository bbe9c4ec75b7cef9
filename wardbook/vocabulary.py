"""Standard labels and the default rules that map raw values to them.

A rule list is a sequence of (label, patterns) pairs. Matching is case- and accent-insensitive.
"""

from collections.abc import Sequence

LabelRules = Sequence[tuple[str, Sequence[str]]]

UNKNOWN = "Unknown"
OTHER = "Other"

# Fallback values for rows with no county or facility.
UNKNOWN_CODE = "UNK"
UNKNOWN_FACILITY = "Unknown Facility"

# Payer categories used to seed every warehouse.
STANDARD_PAYERS = ("Medicare", "Medicaid", "Commercial", "Other", "Unknown")

# Exact-match patterns for each payer category.
PAYER_RULES: LabelRules = (
    ("Medicare", ("MEDICARE",)),
    ("Medicaid", ("MEDICAID",)),
    ("Commercial", ("COMMERCIAL", "PRIVATE", "BLUE CROSS", "HMO")),
    ("Other", ("SELF PAY", "SELF-PAY", "OTHER")),
    ("Unknown", ("UNKNOWN",)),
)

# Exact-match patterns for each gender.
GENDER_RULES: LabelRules = (
    ("Male", ("M", "MALE")),
    ("Female", ("F", "FEMALE")),
    ("Other", ("O", "OTHER", "NON-BINARY", "NONBINARY")),
)

# Substring patterns for each race or ethnicity. The first match is used, which misclassifies some
# common values: "Non-Hispanic White" contains HISP and "Caucasian" contains ASIAN.
RACE_RULES: LabelRules = (
    ("Black/African American", ("BLACK",)),
    ("Hispanic/Latino", ("HISP",)),
    ("Asian", ("ASIAN",)),
    ("White", ("WHITE",)),
    ("American Indian/Alaska Native", ("NATIVE", "AMERICAN INDIAN")),
    ("Native Hawaiian/Other Pacific Islander", ("PACIFIC", "HAWAII")),
)

# `RACE_RULES` preceded by higher-priority rules for the values it misclassifies.
EXTENDED_RACE_RULES: LabelRules = (
    ("Black/African American", ("BLACK", "AFRICAN AMERICAN")),
    ("White", ("NON-HISPANIC WHITE", "CAUCASIAN")),
    ("Hispanic/Latino", ("LATINO",)),
    ("Native Hawaiian/Other Pacific Islander", ("HAWAII",)),
    *RACE_RULES,
)

# Age groups as (label, exclusive upper bound) pairs. The labels use en dashes.
AGE_GROUPS = (("0–17", 18), ("18–29", 30), ("30–44", 45), ("45–64", 65), ("65+", None))
