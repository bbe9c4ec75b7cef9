"""Ingest delivered files into the staging table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.schemas import FACT_TABLE, STAGING_TEXT_COLUMNS
from wardbook.sources.deliveries import read_numbered_lines, read_parquet_delivery
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.csv_records import parse_lines

STAGING_TABLE = "stg_discharges"
QUARANTINE_TABLE = "quarantined_lines"

_BATCH_METADATA_COLUMNS = ("batch_no", "received_at")


def ingest_folder(
    warehouse: Warehouse, path: str, run_time: datetime, file_format: str = "csv"
) -> DataFrame:
    """Overwrite the staging table from a directory of CSV or Parquet files, and return it.

    Rows get a `batch_no` unused by any previous delivery or load, and `run_time` as `received_at`.
    """
    if file_format == "csv":
        ingest_lines(warehouse, read_numbered_lines(warehouse.spark, path), run_time)
    elif file_format == "parquet":
        batch_df, metadata = _stamped(
            warehouse, read_parquet_delivery(warehouse.spark, path), run_time
        )
        staged = {STAGING_TABLE: warehouse.stage(STAGING_TABLE, batch_df)}
        warehouse.publish(staged, metadata, drop=[QUARANTINE_TABLE])
    else:
        raise ValueError(f"deliveries are 'csv' or 'parquet', not {file_format!r}")
    return warehouse.read(STAGING_TABLE)


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Publish parseable CSV lines as the staging table, and quarantine the malformed ones.

    Staging rows keep their file name and line number. Returns every line with its status.
    """
    is_valid = F.col("line_status") == "ok"
    parsed_df = parse_lines(lines).withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    )
    parsed_df, metadata = _stamped(warehouse, parsed_df, run_time)
    valid, malformed = warehouse.stage_divided(STAGING_TABLE, parsed_df, is_valid)
    tables = {
        STAGING_TABLE: valid.without("line_text", "line_status"),
        QUARANTINE_TABLE: malformed.without(
            *STAGING_TEXT_COLUMNS, *_BATCH_METADATA_COLUMNS
        ),
    }
    warehouse.publish(tables, metadata)
    return (
        valid.read().union(malformed.read()).drop("line_text", *_BATCH_METADATA_COLUMNS)
    )


def _stamped(
    warehouse: Warehouse, df: DataFrame, run_time: datetime
) -> tuple[DataFrame, dict]:
    """Return `df` with the next `batch_no` and `received_at`, plus metadata recording the number."""
    loaded_batches = [
        int(load_id)
        for load_id in warehouse.note(FACT_TABLE, "loads", [])
        if load_id.isdecimal()
    ]
    batch_no = max([warehouse.note(STAGING_TABLE, "batch_no", 0), *loaded_batches]) + 1
    batch_columns = dict(zip(_BATCH_METADATA_COLUMNS, map(F.lit, (batch_no, run_time))))
    return df.withColumns(batch_columns), {STAGING_TABLE: {"batch_no": batch_no}}
