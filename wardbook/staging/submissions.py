"""Deduplicate resent and amended hospital submissions to the latest version of each stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import trim_to_null
from wardbook.operators.grouping import max_row_per_key
from wardbook.operators.pinning import pin
from wardbook.operators.sifting import split_by_bloom_filter
from wardbook.schemas import RAW_VALUE_COLUMNS


def latest_submissions(staging: DataFrame) -> DataFrame:
    """Return the latest row per trimmed source ID, with `first_received_at` and `submissions`.

    Ties on `received_at` are broken by the raw values, so the result is independent of input order.
    """
    return combine_submissions(
        _filter_valid_source_ids(staging).withColumns(
            {"first_received_at": F.col("received_at"), "submissions": F.lit(1)}
        )
    )


def get_latest_raw_values(staging: DataFrame) -> DataFrame:
    """Return only the source IDs and raw values of `latest_submissions`.

    IDs are counted first so that rows with a unique ID can skip the shuffle. This scans the input
    more than once, so it should be cheap to reread.
    """
    valid_df = _filter_valid_source_ids(staging)
    columns = ["source_row_id", *RAW_VALUE_COLUMNS]
    duplicate_ids = pin(
        valid_df.groupBy("source_row_id").count().filter("count > 1").drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        valid_df, duplicate_ids, "source_row_id"
    )
    return (
        latest_submissions(candidates_df)
        .select(*columns)
        .union(unique_df.select(*columns))
    )


def combine_submissions(versions_df: DataFrame) -> DataFrame:
    """Merge partial `latest_submissions` results into the result for their combined input."""
    latest_df = max_row_per_key(
        versions_df,
        "source_row_id",
        ["received_at", *RAW_VALUE_COLUMNS],
        first_received_at=F.min("first_received_at"),
        submissions=F.sum("submissions"),
    )
    return latest_df.select(
        "source_row_id",
        *RAW_VALUE_COLUMNS,
        "received_at",
        "first_received_at",
        "submissions"
    )


def rows_without_source_id(staging: DataFrame) -> DataFrame:
    return staging.filter(trim_to_null("source_row_id").isNull())


def _filter_valid_source_ids(staging: DataFrame) -> DataFrame:
    trimmed_df = staging.withColumn("source_row_id", trim_to_null("source_row_id"))
    return trimmed_df.filter("source_row_id IS NOT NULL")
