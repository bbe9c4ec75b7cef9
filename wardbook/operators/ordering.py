"""Global row numbers and ranks, computed without shuffling all rows to a single partition."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, checkpoint, pin


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after` + 1.

    Rows are globally sorted and checkpointed, so their positions are stable even after executor
    loss. Each partition is then offset by the row count of the preceding partitions. Rows with
    equal sort keys share a partition, so `order` should be mostly unique to avoid skew.
    """
    position_cols = alias_columns(
        _part=F.spark_partition_id(), _position=F.monotonically_increasing_id()
    )
    sorted_df = checkpoint(rows.orderBy(*order).select("*", *position_cols))
    partitions_df = sorted_df.groupBy("_part").agg(
        *alias_columns(size=F.count("*"), low=F.min("_position"))
    )
    preceding_count = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    # One row per partition, so the broadcast size is bounded by configuration, not data volume.
    offsets_df = F.broadcast(
        partitions_df.select("_part", (preceding_count - F.col("low")).alias("_shift"))
    )
    row_number = F.col("_position") + F.col("_shift") + (after + 1)
    return sorted_df.join(offsets_df, "_part").select(
        *rows.columns, row_number.alias(name)
    )


def descending_ranks(rows: DataFrame, bucket_width: float, **ranks: str) -> DataFrame:
    """Add a descending rank for each name=column pair. Null values get a null rank.

    A rank is 1 plus the number of rows with a greater value, computed from cumulative counts
    within and across buckets of `bucket_width`. Values must have a fixed decimal scale so that the
    bucket width bounds the size of each window.
    """
    ranked_df = checkpoint(rows)
    actions = {
        name: partial(_rank_table, ranked_df, column, name, bucket_width)
        for name, column in ranks.items()
    }
    for name, table in run_concurrently(rows.sparkSession, actions).items():
        ranked_df = lookup(ranked_df, table, ranks[name])
    return ranked_df


def _rank_table(rows: DataFrame, column: str, name: str, bucket_width: float) -> Pinned:
    bucket = F.floor(F.col(column).cast("double") / bucket_width).alias("_bucket")
    values_df = rows.filter(F.isnotnull(column)).select(bucket, column)
    running_count = F.sum("count").over(Window.orderBy(F.desc("_bucket")))
    offsets_df = values_df.groupBy("_bucket").count()
    offsets_df = offsets_df.select(
        "_bucket", (running_count - F.col("count")).alias("_above")
    )
    running_count_in_bucket = F.sum("count").over(
        Window.partitionBy("_bucket").orderBy(F.desc(column))
    )
    rank = F.col("_above") + running_count_in_bucket - F.col("count") + 1
    value_counts_df = values_df.groupBy("_bucket", column).count()
    return pin(
        value_counts_df.join(offsets_df, "_bucket").select(column, rank.alias(name))
    )
