"""Query helpers for trial runs of jobs against a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.setup import adopt_tables
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import table_path
from wardbook.sources.warehouse import Warehouse
from wardbook.streaming.feed import read_parquet_stream

# Use a fixed timestamp for audit columns so trial runs are comparable.
RUN_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

DISCHARGE_LOCATION_TABLES = ("discharges", "facilities", "counties")


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from the data directory."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if table_names:
        adopt_tables(warehouse, data_dir, table_names)
    return warehouse


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "stg_discharges"
) -> DataFrame:
    """Read a table from the data directory as a streaming DataFrame."""
    # File streams require a directory or glob. Braces make the name a glob, so one file works too.
    return read_parquet_stream(spark, table_path(data_dir, f"{{{table}}}"), table)
