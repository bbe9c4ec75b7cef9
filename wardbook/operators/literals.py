"""Constant DataFrames embedded in the query plan, so no Python worker is needed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame, such as a rule list, from literals. `rows` must not be empty."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, numPartitions=1).select(F.inline(records)).toDF(*columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
