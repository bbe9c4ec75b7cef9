"""Streaming jobs that maintain summary tables over the raw feed.

Each job is a streaming aggregation that upserts changed totals into a warehouse table. None uses a
watermark: rows can arrive months late and must still be counted, and state grows only with the
number of hospitals, diagnoses or days.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.analytics.diagnoses import DIAGNOSIS, rank_diagnoses
from wardbook.analytics.geography import rank_counties
from wardbook.analytics.measures import STAY_TOTALS, stay_totals
from wardbook.dimensions.facilities import resolve_facility
from wardbook.functions.columns import alias_columns
from wardbook.functions.dates import utc_date
from wardbook.operators.grouping import merge_label_variants
from wardbook.plans.revisions import stage_revision
from wardbook.quality.health import unknown_value_counts
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.cleaning import clean_rows
from wardbook.streaming.feed import MicroBatchChanges, start_publishing

BURDEN_TABLE = "live_county_burden"
RANKING_TABLE = "live_diagnosis_ranking"
WEEKLY_TABLE = "live_weekly_admissions"
QUALITY_TABLE = "live_quality_windows"


def start_county_burden(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain admission counts per hospital and each county's percentile rank.

    Rows are pre-aggregated by raw hospital name before joining to the dimensions. These totals also
    give an exact distinct hospital count, which a streaming aggregation cannot compute directly.
    """

    def compute_burden(totals_df: DataFrame) -> DataFrame:
        facilities_df = warehouse.read("facilities")
        by_facility = resolve_facility(totals_df, facilities_df).groupBy("facility_id")
        admissions_df = by_facility.agg(F.sum("count").alias("admissions"))
        return rank_counties(admissions_df, facilities_df, warehouse.read("counties"))

    keys = ["facility_name_raw"]
    totals_df = feed.groupBy(*keys).count()
    return _start_summary_upsert(
        totals_df,
        keys,
        warehouse,
        "live_sender_totals",
        interval,
        {BURDEN_TABLE: compute_burden},
    )


def start_diagnosis_ranking(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None, limit: int = 50
) -> StreamingQuery:
    """Maintain a ranking of the top diagnoses.

    All diagnoses are aggregated, so one that enters the ranking later includes its full history.
    """

    def compute_ranking(totals_df: DataFrame) -> DataFrame:
        return rank_diagnoses(
            merge_label_variants(totals_df, DIAGNOSIS, [], STAY_TOTALS), limit
        )

    totals_df = (
        clean_rows(feed).groupBy(*DIAGNOSIS).agg(*alias_columns(**stay_totals()))
    )
    extracts = {RANKING_TABLE: compute_ranking}
    return _start_summary_upsert(
        totals_df, DIAGNOSIS, warehouse, "live_diagnosis_totals", interval, extracts
    )


def start_weekly_admissions(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    late_after_days: int = 60,
) -> StreamingQuery:
    """Aggregate admissions and charges by admission week and payer; late rows update past weeks."""
    week_start = F.date_sub("admission_date", F.weekday("admission_date"))
    delay_days = F.datediff(utc_date("received_at"), "admission_date")
    totals_df = (
        clean_rows(feed)
        .filter("admission_date IS NOT NULL")
        .groupBy(week_start.alias("week_start"), "payer")
        .agg(
            *alias_columns(
                admissions=F.count("*"),
                total_charges=F.sum("total_charges"),
                late_rows=F.count_if(delay_days > late_after_days),
            )
        )
    )
    return _start_summary_upsert(
        totals_df, ["week_start", "payer"], warehouse, WEEKLY_TABLE, interval
    )


def start_quality_monitor(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    alert_percent: int = 15,
) -> StreamingQuery:
    """Count unknown values and unusable rows in 7-day UTC arrival windows that slide daily."""
    is_unusable = F.expr(
        "admission_date IS NULL OR age IS NULL OR total_charges IS NULL"
    )
    is_alert = F.col("unusable_rows") * 100 > F.col("staging_rows") * alert_percent
    metrics_df = (
        clean_rows(feed)
        .groupBy(F.window("received_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("staging_rows"),
            *unknown_value_counts(),
            F.count_if(is_unusable).alias("unusable_rows"),
        )
        .select(
            utc_date("window.start").alias("window_start"),
            "*",
            is_alert.alias("is_alert"),
        )
        .drop("window")
    )
    return _start_summary_upsert(
        metrics_df, ["window_start"], warehouse, QUALITY_TABLE, interval
    )


def _start_summary_upsert(
    totals_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    table: str,
    interval: str | None,
    extracts: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> StreamingQuery:
    """Upsert changed totals into `table` and publish its derived extracts in the same release."""

    def upsert_batch(batch_df: DataFrame) -> MicroBatchChanges:
        target = warehouse.table_or_empty(table, batch_df.schema)
        staged = {table: stage_revision(warehouse, table, target, batch_df, keys)}
        for name, build_extract in (extracts or {}).items():
            staged[name] = warehouse.stage(name, build_extract(staged[table].read()))
        return MicroBatchChanges(staged)

    return start_publishing(totals_df, warehouse, table, table, upsert_batch, interval)
