"""Streaming queries that process all available files, then return their target table."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.facts.amendments import CORRECTED_COLUMNS
from wardbook.queries.trial import read_table_stream, create_trial_warehouse
from wardbook.schemas import FACT_TABLE
from wardbook.staging.cleaning import CLEANED_COLUMNS
from wardbook.streaming import stays, summaries


def stream_load_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming raw rows and load them into the fact table exactly once."""
    warehouse = create_trial_warehouse(spark, data_dir, "facilities")
    stays.start_loading(
        read_table_stream(spark, data_dir), warehouse
    ).awaitTermination()
    columns = ["discharge_id", "facility_id", *CLEANED_COLUMNS, "received_at"]
    return warehouse.read(FACT_TABLE).select(*columns)


def stream_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest raw version of each stay as hospitals resubmit and amend rows."""
    warehouse = create_trial_warehouse(spark, data_dir)
    stays.start_tracking_submissions(
        read_table_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(stays.SUBMISSIONS_TABLE)


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed corrections to the fact table, handling out-of-order and duplicate events."""
    warehouse = create_trial_warehouse(spark, data_dir, FACT_TABLE)
    corrections = read_table_stream(spark, data_dir, "discharge_corrections")
    stays.start_correcting(corrections, warehouse).awaitTermination()
    columns = ["discharge_id", *CORRECTED_COLUMNS, "correction_id", "corrected_at"]
    return warehouse.read(FACT_TABLE).select(*columns)


def stream_county_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each county's admissions per hospital and percentile from the raw stream."""
    warehouse = create_trial_warehouse(spark, data_dir, "facilities", "counties")
    summaries.start_county_burden(
        read_table_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.BURDEN_TABLE)


def stream_diagnosis_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 50 diagnoses in the raw stream, with average charges and length of stay."""
    warehouse = create_trial_warehouse(spark, data_dir)
    summaries.start_diagnosis_ranking(
        read_table_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.RANKING_TABLE)


def stream_weekly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions and charges by admission week and payer, updating for late data."""
    warehouse = create_trial_warehouse(spark, data_dir)
    summaries.start_weekly_admissions(
        read_table_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.WEEKLY_TABLE)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor unknown and invalid values over sliding seven-day windows, alerting above 15%."""
    warehouse = create_trial_warehouse(spark, data_dir)
    summaries.start_quality_monitor(
        read_table_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(summaries.QUALITY_TABLE)
