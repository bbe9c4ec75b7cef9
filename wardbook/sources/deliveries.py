"""Readers for directories of files delivered by hospitals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.csv_lines import strip_byte_order_mark
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import pin
from wardbook.schemas import STAGING_TEXT_SCHEMA


def read_parquet_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read the staging text columns from Parquet files by name. Missing columns are null."""
    return spark.read.schema(STAGING_TEXT_SCHEMA).parquet(
        str(path), recursiveFileLookup=True
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (`file_name`, `line_no`, `line_text`), where `file_name` is the full path.

    Large files are read in multiple splits to avoid a single-task bottleneck. A first pass
    materializes each split's line count and each file's header, so headers need no further scan.
    Other lines are numbered on read, using their position within the split plus the line count
    of the preceding splits.
    """
    lines = spark.read.text(str(path), recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.struct("_metadata.file_block_length", F.spark_partition_id()).alias("cut"),
        F.monotonically_increasing_id().alias("position"),
        strip_byte_order_mark("value").alias("line_text"),
    )
    split_keys = ["file_name", "split", "cut"]
    header = F.min_by("line_text", F.when(F.col("split") == 0, F.col("position")))
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_stats = pin(
        lines.groupBy(*split_keys)
        .agg(*alias_columns(size=F.count("*"), low=F.min("position"), header=header))
        .withColumn("shift", cumulative_line_count - F.expr("size + low - 1"))
    )
    line_no = F.when(
        F.expr("position - low BETWEEN 0 AND size - 1"), F.expr("position + shift")
    )
    line_no = line_no.otherwise(
        F.raise_error(f"{path} changed or was split anew while being read")
    )
    numbered_lines = lookup(lines, split_stats, split_keys).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
    headers = split_stats.rows.filter("split = 0").selectExpr(
        "file_name", "1L", "header"
    )
    return numbered_lines.filter("line_no <> 1").union(headers)
