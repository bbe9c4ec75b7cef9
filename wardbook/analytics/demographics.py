"""Admissions by patient demographics and payer.

Labels are used as stored, with case- and accent-insensitive comparison. Nulls are grouped
separately from Unknown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.analytics.measures import avg_charges, stay_totals, total_charges
from wardbook.dimensions.facilities import with_county
from wardbook.functions.arithmetic import percentage
from wardbook.functions.columns import alias_columns
from wardbook.functions.labels import age_group
from wardbook.functions.text import fold_literal
from wardbook.operators.grouping import merge_label_variants, totals_by_label
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import checkpoint
from wardbook.vocabulary import UNKNOWN


def demographic_breakdown(stays: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return admissions and percentage of total by gender and race/ethnicity.

    Each row counts as `weight` stays, so the input can be pre-aggregated.
    """
    return _compute_shares(stays, ["gender", "race_ethnicity"], weight).orderBy(
        "race_ethnicity", "gender"
    )


def payer_mix(stays: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return admissions and percentage of total by payer, largest share first."""
    return _compute_shares(stays, ["payer"], weight).orderBy(
        F.desc("admissions"), "payer"
    )


def age_group_profile(stays: DataFrame) -> DataFrame:
    """Return admissions and charges by age group, derived from the stored age."""
    totals = stays.groupBy(age_group("age").alias("age_group")).agg(
        *alias_columns(**stay_totals())
    )
    return _with_share(totals).select(
        "age_group", "admissions", "pct_of_total", total_charges(), avg_charges()
    )


def demographic_splits(stays: DataFrame) -> DataFrame:
    """Return separate breakdowns of admissions by gender, race/ethnicity and age group."""
    stays_with_age_group = stays.withColumn("age_group", age_group("age"))
    counts = _count_by_dimension(
        stays_with_age_group, ["gender", "race_ethnicity", "age_group"]
    )
    return _with_share(
        counts.select("dimension_name", "label", "admissions"), ["dimension_name"]
    )


def unknown_value_bias(
    stays: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Bound the effect of unknown values on each known gender, race and payer share per county.

    `pct_low` assumes that no unknown stay has the label and `pct_high` that all do.
    `pct_of_known` assumes that unknown values have the same distribution as known values.
    """
    stays_with_county = with_county(stays, facilities, counties)
    is_known = F.coalesce(F.col("label_key") != fold_literal(UNKNOWN), F.lit(False))
    counts = checkpoint(
        _count_by_dimension(
            stays_with_county, ["gender", "race_ethnicity", "payer"], by=["county_name"]
        )
    )
    group_cols = ["county_name", "dimension_name"]
    totals = counts.groupBy(*group_cols).agg(
        F.sum("admissions").alias("stays"),
        F.sum(F.when(is_known, 0).otherwise(F.col("admissions"))).alias(
            "unknown_admissions"
        ),
    )
    return lookup(counts.filter(is_known), totals, group_cols).select(
        *group_cols,
        "label",
        "admissions",
        "unknown_admissions",
        *alias_columns(
            pct_low=percentage("admissions", "stays"),
            pct_of_known=percentage("admissions", F.expr("stays - unknown_admissions")),
            pct_high=percentage(F.expr("admissions + unknown_admissions"), "stays"),
        ),
    )


def _compute_shares(
    stays: DataFrame, label_cols: Sequence[str], weight: Column | int
) -> DataFrame:
    counts = totals_by_label(stays, label_cols, admissions=F.sum(F.lit(weight)))
    return _with_share(counts.select(*label_cols, "admissions"))


def _with_share(counts: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add `pct_of_total`. The window is small, with only one row per label."""
    total = F.sum("admissions").over(Window.partitionBy(*partition_cols))
    return counts.withColumn("pct_of_total", percentage("admissions", total))


def _count_by_dimension(
    stays: DataFrame, dimensions: list[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count admissions per dimension and label, aggregating first to keep the unpivot small."""
    counts = stays.groupBy(*by, *dimensions).agg(F.count("*").alias("admissions"))
    unpivoted = counts.unpivot(
        [*by, "admissions"], dimensions, "dimension_name", "label"
    )
    return merge_label_variants(
        unpivoted, ["label"], [*by, "dimension_name"], ["admissions"]
    )
