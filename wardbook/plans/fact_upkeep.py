"""Fact table maintenance jobs. Each returns the resulting stays with their outcomes.

A job rewrites only the admission year partitions in which it changes a stay.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.dimensions.facilities import resolve_facility
from wardbook.facts.amendments import (
    RESUBMITTED_COLUMNS,
    apply_corrections,
    apply_resubmissions,
    latest_corrections,
    resubmitted_values,
    unmatched_corrections,
)
from wardbook.facts.copies import find_duplicate_hashes, without_reloaded_copies
from wardbook.facts.repair import fill_age_group, find_stays_missing_age_group
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.pinning import checkpoint, pin, pin_as_table
from wardbook.operators.sifting import sparse_lookup
from wardbook.plans.audit import require_not_null, get_table_rules
from wardbook.plans.fact_steps import (
    VIOLATIONS_TABLE,
    UNMATCHED_TABLE,
    stage_violations,
    stage_new_stays,
    stage_repairs,
    stage_replacement,
    stage_set_aside,
    with_age_group_column,
)
from wardbook.plans.revisions import (
    materialise_with_key_range,
    filter_by_key_range,
    filter_by_batch_keys,
)
from wardbook.quality.checks import with_failed_rules
from wardbook.schemas import FACT_TABLE, YEAR_COLUMN
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.cleaning import clean_rows
from wardbook.staging.submissions import get_latest_raw_values, rows_without_source_id

QUARANTINE_TABLE = "quarantined_discharges"
UNIDENTIFIED_TABLE = "rows_without_source_id"


def validate_and_publish(warehouse: Warehouse) -> DataFrame:
    """Keep the stays that pass the fact table's rules, and move the rest to the quarantine table."""
    fact = warehouse.table(FACT_TABLE)
    facilities = warehouse.read("facilities")
    validate = partial(
        with_failed_rules,
        facilities=facilities,
        rules=get_table_rules(warehouse, FACT_TABLE),
    )
    invalid = warehouse.stage(
        QUARANTINE_TABLE, validate(fact.read()).filter("failed_rules IS NOT NULL")
    )
    rewritten, unchanged = stage_replacement(
        warehouse,
        fact,
        invalid.read(),
        lambda df: validate(df).filter("failed_rules IS NULL"),
    )
    quarantine = warehouse.extended(QUARANTINE_TABLE, invalid)
    warehouse.publish({FACT_TABLE: unchanged + rewritten, QUARANTINE_TABLE: quarantine})
    stays = invalid.read().unionByName(
        warehouse.read(FACT_TABLE), allowMissingColumns=True
    )
    return stays.withColumn("is_published", F.isnull("failed_rules"))


def repair_out_of_range(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Set negative lengths of stay, negative charges and invalid ages to null, keeping the rows."""
    repaired, unchanged = stage_repairs(
        warehouse, warehouse.table(FACT_TABLE), run_time
    )
    warehouse.publish({FACT_TABLE: unchanged + repaired})
    return repaired.read().unionByName(
        unchanged.read().withColumn("values_nulled", F.lit(0))
    )


def backfill_age_group(warehouse: Warehouse) -> DataFrame:
    """Add the `age_group` column after `age` if it is absent, and backfill its missing values."""
    fact = with_age_group_column(warehouse.table(FACT_TABLE))
    missing_df = find_stays_missing_age_group(fact.read())
    backfilled, unchanged = stage_replacement(
        warehouse, fact, missing_df, fill_age_group
    )
    warehouse.publish({FACT_TABLE: unchanged + backfilled})
    return warehouse.read(FACT_TABLE)


def deduplicate_reloaded_stays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate stays that were loaded more than once, keeping the first occurrence."""
    fact = warehouse.table(FACT_TABLE)
    duplicate_hashes = find_duplicate_hashes(fact.read())
    deduplicate = partial(without_reloaded_copies, suspects=duplicate_hashes)
    deduplicated, unchanged = stage_replacement(
        warehouse, fact, duplicate_hashes.rows, deduplicate
    )
    warehouse.publish({FACT_TABLE: unchanged + deduplicated})
    return deduplicated.read().unionByName(
        unchanged.read().withColumn("copies_removed", F.lit(0))
    )


def merge_corrections(
    warehouse: Warehouse, corrections: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply each stay's latest correction, and save unmatched corrections to a separate table."""
    fact = warehouse.table(FACT_TABLE)
    latest = materialise_with_key_range(latest_corrections(corrections), "discharge_id")
    correct_stays = partial(apply_corrections, latest=latest, run_time=run_time)
    matched_stays = correct_stays(
        filter_by_key_range(fact.read(), latest, "discharge_id"), how="inner"
    )
    matched_keys = checkpoint(
        matched_stays.select("discharge_id", YEAR_COLUMN, "is_changed")
    )
    unmatched_df = unmatched_corrections(corrections, latest, matched_keys)
    tasks = {
        "merge": partial(
            stage_replacement,
            warehouse,
            fact,
            matched_keys.filter("is_changed"),
            correct_stays,
        ),
        "set aside": partial(stage_set_aside, warehouse, UNMATCHED_TABLE, unmatched_df),
    }
    (merged, unchanged), unmatched_table = run_concurrently(
        warehouse.spark, tasks
    ).values()
    warehouse.publish(
        {FACT_TABLE: unchanged + merged, UNMATCHED_TABLE: unmatched_table}
    )
    return merged.read().unionByName(
        unchanged.read().withColumn("is_changed", F.lit(False))
    )


def upsert_by_source_id(
    warehouse: Warehouse, staging: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the latest staging row for each source id into the fact table.

    The facilities dimension is not modified. Rows without a source id go to a separate table, and
    a missing `received_at` raises an error. Stays that violate a rule are still written, and the
    violations are reported.
    """
    require_not_null(staging, "received_at")
    fact = warehouse.table(FACT_TABLE)
    facilities = warehouse.read("facilities")
    key = "source_row_id"
    resolved_df = resolve_facility(
        clean_rows(get_latest_raw_values(staging)), facilities, staging
    )
    batch = materialise_with_key_range(
        resolved_df.select(key, *RESUBMITTED_COLUMNS), key, pin_as_table
    )
    # Match the batch to the fact table using only ids, so full rows are joined only for matches.
    existing_ids = pin(
        filter_by_batch_keys(fact.read().select(key), batch, key).distinct()
    )
    matched_df, new_df = (
        sparse_lookup(batch.rows, existing_ids, key, how) for how in ("semi", "anti")
    )
    resubmitted = materialise_with_key_range(resubmitted_values(matched_df), key)
    update_stays = partial(
        apply_resubmissions, resubmitted=resubmitted, run_time=run_time
    )
    resubmitted_stays = update_stays(
        filter_by_key_range(fact.read(), resubmitted, key), how="inner"
    )
    updated_df = checkpoint(resubmitted_stays.filter("outcome = 'updated'"))

    missing_id_df = rows_without_source_id(staging)
    tasks = {
        "amend": partial(stage_replacement, warehouse, fact, updated_df, update_stays),
        "insert": partial(stage_new_stays, warehouse, fact, new_df, run_time),
        "set aside": partial(
            stage_set_aside, warehouse, UNIDENTIFIED_TABLE, missing_id_df
        ),
    }
    (rewritten, unchanged), new_stays, missing_id_table = run_concurrently(
        warehouse.spark, tasks
    ).values()
    inserted_df = new_stays.table.read().withColumn("outcome", F.lit("inserted"))
    tables = {
        FACT_TABLE: unchanged + rewritten + new_stays.table,
        UNIDENTIFIED_TABLE: missing_id_table,
        VIOLATIONS_TABLE: stage_violations(
            warehouse, updated_df.unionByName(inserted_df), "upsert"
        ),
    }
    warehouse.publish(tables, {FACT_TABLE: new_stays.notes})
    return (
        rewritten.read()
        .unionByName(update_stays(unchanged.read()))
        .unionByName(inserted_df)
    )
