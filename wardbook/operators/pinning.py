"""Materialise a DataFrame to durable storage and collect its metrics in the same pass."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wardbook.sources.scratch import get_checkpoint_dir, new_scratch_path

BROADCAST_LIMIT_SETTING = "spark.wardbook.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


@dataclass(frozen=True)
class Pinned:
    """A materialised DataFrame with its row count, estimated size and any requested metrics."""

    rows: DataFrame
    count: int
    size_in_bytes: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_in_bytes <= broadcast_limit(self.rows.sparkSession)

    def renamed(self, **columns: str) -> "Pinned":
        """Select and rename columns, given as new=old. The size estimate remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns.values()).toDF(*columns))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or -1 if the session disables auto-broadcast."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def pin(rows: DataFrame, **metrics: Column) -> Pinned:
    """Checkpoint a DataFrame, collecting its size and the given metrics in the same pass."""
    return _materialise_with_metrics(rows, checkpoint, metrics)


def pin_as_table(rows: DataFrame, **metrics: Column) -> Pinned:
    """Like `pin`, but write Parquet files to the shared directory. Use for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which each self-join squares. After twenty
    iterations the estimate has millions of digits and query planning stalls. Parquet files report
    their actual size instead.
    """
    return _materialise_with_metrics(rows, _materialise_to_parquet, metrics)


def _materialise_to_parquet(rows: DataFrame) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialise_with_metrics(
    rows: DataFrame,
    materialise: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> Pinned:
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.expr("count(*) AS _count"),
        F.expr(f"sum({_row_size_sql(rows.schema)}) AS _size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialised_df = materialise(observed_df)
    # Spark reports no metrics for a plan that it can prove is empty without executing it.
    observed_metrics = observation.get
    return Pinned(
        materialised_df,
        observed_metrics.get("_count", 0),
        observed_metrics.get("_size") or 0,
        {name: observed_metrics.get(name) for name in metrics},
    )


def _row_size_sql(schema: StructType) -> str:
    """Build SQL for an upper-bound estimate of a row's size in a join hash table, in bytes."""
    size_terms = [str(32 + 24 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_terms.append(f"8 * coalesce(octet_length(string(`{field.name}`)), 0)")
    return " + ".join(size_terms)
