"""Generate surrogate keys for new stays. Existing IDs never change and gaps are not reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.ordering import number_rows


def max_discharge_id(stays: DataFrame) -> int:
    return stays.agg(F.max("discharge_id")).first()[0] or 0


def with_unique_ids(df: DataFrame, after: int) -> DataFrame:
    """Assign unique positive IDs greater than `after`, using a separate range for each task.

    This avoids a shuffle and a second pass, but leaves gaps between the ranges.
    A bigint allows about a billion tasks over the lifetime of the table.
    """
    return df.withColumn(
        "discharge_id", F.monotonically_increasing_id() + (max(after, 0) + 1)
    )


def with_ids_in_arrival_order(staging: DataFrame, after: int) -> DataFrame:
    """Sort by arrival time, then source ID, and assign consecutive IDs greater than `after`.

    Ties are broken by input position, so even heavily duplicated rows are spread across tasks.
    Pass a materialized table so that positions are deterministic across task retries.
    """
    indexed = staging.withColumn("_place", F.monotonically_increasing_id())
    sort_columns = ["received_at", "source_row_id", "_place"]
    return number_rows(indexed, sort_columns, "discharge_id", after).drop("_place")
