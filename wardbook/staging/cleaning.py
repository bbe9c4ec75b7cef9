"""Cleaning rules that convert raw string columns to typed, standardized values.

Each function adds columns to the staging data without filtering rows. All transformations are
row-level, so they require no shuffle and work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import MAX_AGE, MAX_STAY_DAYS
from wardbook.functions.labels import (
    age_group,
    label_by_substring,
    label_by_exact_match,
)
from wardbook.functions.parsing import (
    parse_leading_integer,
    parse_amount,
    parse_date,
    strip_currency_formatting,
)
from wardbook.functions.text import fold, trim_to_null
from wardbook.vocabulary import (
    GENDER_RULES,
    OTHER,
    PAYER_RULES,
    RACE_RULES,
    UNKNOWN,
    LabelRules,
)

CLEANED_COLUMNS = (
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "age",
    "age_group",
    "gender",
    "race_ethnicity",
    "primary_diagnosis",
    "payer",
    "total_charges",
    "source_row_id",
)


def clean_rows(
    staging: DataFrame,
    race_rules: LabelRules = RACE_RULES,
    payer_rules: LabelRules = PAYER_RULES,
) -> DataFrame:
    """Add all `CLEANED_COLUMNS`. Negative charges become null, as the fact table disallows them."""
    return (
        staging.transform(clean_length_of_stay)
        .transform(clean_age)
        .transform(normalize_gender)
        .transform(normalize_race_ethnicity, race_rules)
        .transform(normalize_payer, payer_rules)
        .transform(clean_text)
        .transform(clean_charges)
        .withColumn(
            "total_charges", F.expr("if(total_charges >= 0, total_charges, NULL)")
        )
        .drop("stay_source")
    )


def clean_dates(staging: DataFrame) -> DataFrame:
    """Add `admission_date` and `discharge_date`. Implausible but valid dates are kept."""
    return staging.withColumns(
        {
            name: parse_date(f"{name}_raw")
            for name in ("admission_date", "discharge_date")
        }
    )


def clean_length_of_stay(staging: DataFrame) -> DataFrame:
    """Add the parsed dates, `length_of_stay`, and `stay_source` (how the length was derived).

    Prefer the reported length if it is between 1 and `MAX_STAY_DAYS`. Otherwise fall back to the
    date difference, using 0 if the dates are reversed and null if it exceeds the maximum.
    """
    reported_days = F.col("_days_sent")
    derived_days = F.col("_days_dated")
    use_raw = reported_days.between(1, MAX_STAY_DAYS)
    use_dates = derived_days <= MAX_STAY_DAYS
    length = F.when(use_raw, reported_days).when(
        use_dates, F.greatest(derived_days, F.lit(0))
    )
    source = F.when(use_raw, "raw").when(use_dates, "dates").otherwise("none")
    temp_columns = {
        "_days_sent": parse_leading_integer("length_of_stay_raw"),
        "_days_dated": F.datediff("discharge_date", "admission_date"),
    }
    return (
        clean_dates(staging)
        .withColumns(temp_columns)
        .withColumns({"length_of_stay": length.cast("int"), "stay_source": source})
        .drop(*temp_columns)
    )


def clean_age(staging: DataFrame) -> DataFrame:
    """Add `age` and `age_group`. Out-of-range ages become null but map to the nearest group."""
    years = F.col("age")
    return staging.withColumn("age", parse_leading_integer("age_raw")).withColumns(
        {
            "age": F.when(years.between(0, MAX_AGE), years).cast("int"),
            "age_group": age_group(years),
        }
    )


def normalize_gender(staging: DataFrame, rules: LabelRules = GENDER_RULES) -> DataFrame:
    """Add `gender` by exact match on the normalized text, defaulting to Unknown."""
    label = label_by_exact_match("gender", rules, UNKNOWN)
    return _with_normalized_text(staging, "gender").withColumn("gender", label)


def normalize_race_ethnicity(
    staging: DataFrame, rules: LabelRules = RACE_RULES
) -> DataFrame:
    """Add `race_ethnicity` by substring match, using Unknown if blank and Other if unmatched.

    The default rules misclassify some common values; `EXTENDED_RACE_RULES` corrects them.
    """
    has_value = F.trim("race_ethnicity_raw") != ""
    label = F.when(has_value, label_by_substring("race_ethnicity", rules, OTHER))
    normalized_df = staging.withColumn("race_ethnicity", fold("race_ethnicity_raw"))
    return normalized_df.withColumn("race_ethnicity", label.otherwise(UNKNOWN))


def normalize_payer(staging: DataFrame, rules: LabelRules = PAYER_RULES) -> DataFrame:
    """Add `payer` by exact match on the normalized text, using Other if blank or unmatched."""
    label = label_by_exact_match("payer", rules, OTHER)
    return _with_normalized_text(staging, "payer").withColumn("payer", label)


def clean_text(staging: DataFrame) -> DataFrame:
    """Add `primary_diagnosis` and trim `source_row_id`; blank strings become null."""
    return staging.withColumns(
        {
            "primary_diagnosis": trim_to_null("primary_diagnosis_raw"),
            "source_row_id": trim_to_null("source_row_id"),
        }
    )


def clean_charges(staging: DataFrame) -> DataFrame:
    """Add `total_charges` as an exact decimal amount, preserving negative values."""
    stripped_df = staging.withColumn(
        "total_charges", strip_currency_formatting("total_charges_raw")
    )
    return stripped_df.withColumn("total_charges", parse_amount("total_charges"))


def _with_normalized_text(staging: DataFrame, column: str) -> DataFrame:
    """Add `column` as its raw value, trimmed and with case and accents folded.

    Uses two steps because Spark would otherwise repeat the trim in each branch of `fold`.
    """
    return staging.withColumn(column, F.trim(f"{column}_raw")).withColumn(
        column, fold(column)
    )
