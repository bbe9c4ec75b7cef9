"""Apply corrections and resubmitted rows to existing stays."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.facts.repair import update_values
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned
from wardbook.operators.sifting import sparse_lookup
from wardbook.schemas import STAY_VALUE_COLUMNS

CORRECTED_COLUMNS = ("length_of_stay", "primary_diagnosis", "payer", "total_charges")
CORRECTION_ORDER = ("corrected_at", "correction_id")
RESUBMITTED_COLUMNS = (*STAY_VALUE_COLUMNS, "age_group")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per stay, as the lookup table for `apply_corrections`."""
    correction = F.struct(*CORRECTION_ORDER, *CORRECTED_COLUMNS)
    return corrections.groupBy("discharge_id").agg(F.max(correction).alias("new"))


def apply_corrections(
    stays: DataFrame, latest: Pinned, run_time: datetime, how: str = "left"
) -> DataFrame:
    """Overwrite `CORRECTED_COLUMNS` from `latest`, including nulls, and add `is_changed`.

    If `stays` has the `CORRECTION_ORDER` columns, they track the last correction applied, and
    only newer corrections take effect. If `how` is "inner", stays with no match in `latest`
    are dropped.
    """
    joined = sparse_lookup(stays, latest, "discharge_id", how)
    if set(CORRECTION_ORDER) <= set(stays.columns):
        incoming_version = F.struct(*(f"new.{name}" for name in CORRECTION_ORDER))
        is_newer = incoming_version > F.struct(*CORRECTION_ORDER)
        joined = joined.withColumn("new", F.when(is_newer, F.col("new")))
        joined = joined.withColumns(_build_update_expressions(CORRECTION_ORDER))
    return update_values(
        joined, _build_update_expressions(CORRECTED_COLUMNS), run_time
    ).drop("new")


def unmatched_corrections(
    corrections: DataFrame, latest: Pinned, matched: DataFrame
) -> DataFrame:
    """Return the distinct corrections whose `discharge_id` is not in `matched`."""
    unmatched_ids = latest.rows.select("discharge_id").join(
        matched, "discharge_id", "anti"
    )
    return lookup(corrections, unmatched_ids, "discharge_id", "semi").distinct()


def resubmitted_values(cleaned: DataFrame) -> DataFrame:
    """Build the `apply_resubmissions` lookup table from cleaned stays with unique source IDs."""
    return cleaned.select("source_row_id", F.struct(*RESUBMITTED_COLUMNS).alias("new"))


def apply_resubmissions(
    stays: DataFrame, resubmitted: Pinned, run_time: datetime, how: str = "left"
) -> DataFrame:
    """Update stays with resubmitted values, joined on `source_row_id`, and add `outcome`.

    If `how` is "inner", stays with no resubmission are dropped.
    """
    joined = sparse_lookup(stays, resubmitted, "source_row_id", how)
    updated = update_values(
        joined, _build_update_expressions(STAY_VALUE_COLUMNS), run_time
    )
    if "age_group" in stays.columns:
        age_group = F.expr("if(is_changed, new.age_group, age_group)")
        updated = updated.withColumn("age_group", age_group)
    outcome = (
        F.when(F.isnull("new"), "untouched")
        .when(F.col("is_changed"), "updated")
        .otherwise("unchanged")
    )
    return updated.select(*stays.columns, outcome.alias("outcome"))


def _build_update_expressions(columns: Sequence[str]) -> dict[str, Column]:
    return {name: F.expr(f"if(new IS NULL, {name}, new.{name})") for name in columns}
