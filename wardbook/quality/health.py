"""Post-load health checks on the fact table.

Conditional counts are null rather than zero when the fact table is empty, so that an empty load
can't be mistaken for a clean one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.dimensions.facilities import fallback_facility
from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold, fold_literal
from wardbook.vocabulary import UNKNOWN


def health_totals(stays: DataFrame) -> DataFrame:
    """Count `admissions` and stays with unknown values per facility."""
    return stays.groupBy("facility_id").agg(
        F.count("*").alias("admissions"), *unknown_value_counts()
    )


def health_report(
    staging: DataFrame, totals: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Report row counts, unknown values and facility coverage as `metric` and `value` pairs.

    `totals` is the output of `health_totals`.
    """
    unknown_count_columns = totals.drop("facility_id", "admissions").columns
    stay_count = F.zeroifnull(F.sum("admissions"))
    is_fallback = F.col("facility_id") == fallback_facility(facilities)
    wide = totals.withColumn("on_fallback", is_fallback).agg(
        *alias_columns(
            fact_rows_loaded=stay_count,
            **{name: F.sum(name) for name in unknown_count_columns},
        ),
        stay_count.alias("discharges_rows"),
        F.expr("sum(if(facility_id IS NULL, admissions, 0)) AS null_facility_id"),
        F.expr("sum(if(on_fallback, admissions, 0)) AS unknown_facility_rows"),
    )
    return _count_staging_rows(staging).union(
        wide.unpivot([], wide.columns, "metric", "value")
    )


def row_counts(staging: DataFrame, stays: DataFrame) -> DataFrame:
    return _count_staging_rows(staging).union(
        stays.selectExpr("'fact_rows_loaded'", "count(*)")
    )


def unknown_counts(stays: DataFrame) -> DataFrame:
    """Return one row counting stays with Unknown gender, race or payer, or a null diagnosis."""
    return stays.agg(*unknown_value_counts())


def unknown_value_counts() -> list[Column]:
    unknown_label = fold_literal(UNKNOWN)
    return [
        _count_stays_where(fold("gender") == unknown_label, "unknown_gender"),
        _count_stays_where(fold("race_ethnicity") == unknown_label, "unknown_race_eth"),
        _count_stays_where(F.isnull("primary_diagnosis"), "null_primary_dx"),
        _count_stays_where(fold("payer") == unknown_label, "unknown_payer"),
    ]


def facility_coverage(stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one row with the total, null-facility and fallback-facility stay counts."""
    flagged = stays.withColumn(
        "on_fallback", F.col("facility_id") == fallback_facility(facilities)
    )
    return flagged.agg(
        F.count("*").alias("discharges_rows"),
        _count_stays_where(F.isnull("facility_id"), "null_facility_id"),
        _count_stays_where(F.col("on_fallback"), "unknown_facility_rows"),
    )


def _count_staging_rows(staging: DataFrame) -> DataFrame:
    return staging.selectExpr("'staging_rows' AS metric", "count(*) AS value")


def _count_stays_where(condition: Column, name: str) -> Column:
    return F.sum(F.when(condition, 1).otherwise(0)).alias(name)
