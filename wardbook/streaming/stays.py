"""Streaming jobs that maintain tables with one row per stay.

The target table is their only state. A state store would duplicate it and could never evict keys,
because arbitrarily late data is accepted. Each micro-batch writes only the rows it changes.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardbook.dimensions.facilities import resolve_facility
from wardbook.facts.amendments import (
    CORRECTION_ORDER,
    apply_corrections,
    latest_corrections,
    unmatched_corrections,
)
from wardbook.operators.pinning import checkpoint
from wardbook.plans.fact_steps import (
    VIOLATIONS_TABLE,
    UNMATCHED_TABLE,
    stage_violations,
    stage_new_stays,
    stage_set_aside,
    with_age_group_column,
)
from wardbook.plans.revisions import (
    materialise_with_key_range,
    filter_by_batch_keys,
    stage_revision,
)
from wardbook.schemas import FACT_TABLE, STORED_FACT_SCHEMA
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.cleaning import clean_rows
from wardbook.staging.submissions import combine_submissions, latest_submissions
from wardbook.streaming.feed import MicroBatchChanges, start_publishing

SUBMISSIONS_TABLE = "latest_submissions"


def start_loading(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean each raw row and append it to the fact table with its `received_at`.

    Dimensions are not updated, so unmatched hospitals map to the fallback facility. Stays that
    violate a rule are still loaded, and the violations are reported in the same release.
    """

    def append_batch(batch_df: DataFrame) -> MicroBatchChanges:
        fact = with_age_group_column(
            warehouse.table_or_empty(FACT_TABLE, STORED_FACT_SCHEMA)
        )
        fact = fact.with_column(feed.schema["received_at"], after="source_row_id")
        stays_df = resolve_facility(clean_rows(batch_df), warehouse.read("facilities"))
        staged = stage_new_stays(warehouse, fact, stays_df, datetime.now(timezone.utc))
        violations = stage_violations(warehouse, staged.table.read(), "stream")
        return MicroBatchChanges(
            {FACT_TABLE: fact + staged.table, VIOLATIONS_TABLE: violations},
            staged.notes,
        )

    return start_publishing(
        feed, warehouse, "loading", FACT_TABLE, append_batch, interval
    )


def start_tracking_submissions(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest raw version of each stay. An older version never replaces a newer one."""

    def merge_batch(batch_df: DataFrame) -> MicroBatchChanges:
        incoming_df = latest_submissions(batch_df)
        if SUBMISSIONS_TABLE not in warehouse:
            return MicroBatchChanges(
                {SUBMISSIONS_TABLE: warehouse.stage(SUBMISSIONS_TABLE, incoming_df)}
            )
        target = warehouse.table(SUBMISSIONS_TABLE)
        updates = materialise_with_key_range(incoming_df, "source_row_id")
        existing_df = filter_by_batch_keys(target.read(), updates, "source_row_id")
        merged_df = combine_submissions(existing_df.unionByName(updates.rows))
        staged = stage_revision(
            warehouse, SUBMISSIONS_TABLE, target, merged_df, ["source_row_id"]
        )
        return MicroBatchChanges({SUBMISSIONS_TABLE: staged})

    return start_publishing(
        feed, warehouse, "submissions", SUBMISSIONS_TABLE, merge_batch, interval
    )


def start_correcting(
    corrections: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge corrections into the fact table, tolerating duplicate and out-of-order delivery.

    Each stay records its last applied correction, so an older one cannot overwrite it.
    """

    def merge_batch(batch_df: DataFrame) -> MicroBatchChanges:
        fact = warehouse.table(FACT_TABLE)
        for name in CORRECTION_ORDER:
            fact = fact.with_column(batch_df.schema[name], after="updated_at")
        updates = materialise_with_key_range(
            latest_corrections(batch_df), "discharge_id"
        )
        matched_df = checkpoint(
            filter_by_batch_keys(fact.read(), updates, "discharge_id")
        )
        corrected_df = apply_corrections(
            matched_df, updates, datetime.now(timezone.utc)
        ).drop("is_changed")
        unmatched_df = unmatched_corrections(batch_df, updates, matched_df)
        return MicroBatchChanges(
            {
                FACT_TABLE: stage_revision(
                    warehouse, FACT_TABLE, fact, corrected_df, ["discharge_id"]
                ),
                UNMATCHED_TABLE: stage_set_aside(
                    warehouse, UNMATCHED_TABLE, unmatched_df
                ),
            }
        )

    return start_publishing(
        corrections, warehouse, "corrections", FACT_TABLE, merge_batch, interval
    )
