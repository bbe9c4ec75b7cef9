"""Exact percentiles per group, computed without sorting or collecting entire groups."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.lookup import lookup


def exact_percentiles(
    rows: DataFrame,
    key: str,
    percentiles: Mapping[str, tuple[str, int]],
    bucket_width: float,
    min_values: int = 1,
) -> DataFrame:
    """Compute nearest-rank percentiles for each key with at least `min_values` values.

    `percentiles` maps each output column name to (input column, percent). Percentile p of n
    non-null values is the value at ascending rank ceil(p * n / 100).

    The first pass builds a histogram to locate the bucket containing each rank. The second counts
    each distinct value in only those buckets. Both use map-side aggregation. Values must have a
    fixed decimal scale so that `bucket_width` bounds the size of each window.
    """
    columns = list(dict.fromkeys(column for column, _ in percentiles.values()))
    values_df = (
        rows.select(key, F.posexplode(F.array(*columns)).alias("measure", "value"))
        .filter("value IS NOT NULL")
        .withColumn("bucket", F.floor(F.col("value").cast("double") / bucket_width))
    )
    bucket_keys = [key, "measure", "bucket"]

    def reaches_rank(count_col: str, column: str, percent: int) -> Column:
        return F.expr(
            f"measure = {columns.index(column)} AND 100 * {count_col} >= {percent} * total"
        )

    group_window = Window.partitionBy(key, "measure")
    contains_percentile = reduce(
        or_,
        (
            reaches_rank("through", *spec) & ~reaches_rank("before", *spec)
            for spec in percentiles.values()
        ),
    )
    target_buckets_df = (
        values_df.groupBy(*bucket_keys)
        .count()
        .withColumn("through", F.sum("count").over(group_window.orderBy("bucket")))
        .withColumns(
            {
                "before": F.expr("through - count"),
                "total": F.sum("count").over(group_window),
            }
        )
        .filter(contains_percentile & (F.col("total") >= min_values))
        .select(*bucket_keys, "before", "total")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("value")
    candidates_df = (
        lookup(values_df, target_buckets_df, bucket_keys, "inner", match_nulls=True)
        .groupBy(*bucket_keys, "before", "total", "value")
        .count()
        .withColumn("through", F.col("before") + F.sum("count").over(bucket_window))
    )
    return candidates_df.groupBy(key).agg(
        *(
            F.min(F.when(reaches_rank("through", column, percent), F.col("value")))
            .cast(rows.schema[column].dataType)
            .alias(name)
            for name, (column, percent) in percentiles.items()
        )
    )
