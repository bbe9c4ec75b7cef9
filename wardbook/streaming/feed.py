"""Read incoming files as a stream and publish each micro-batch exactly once."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardbook.schemas import SCHEMAS
from wardbook.sources.stored import StoredTable
from wardbook.sources.warehouse import Warehouse

DEFAULT_BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class MicroBatchChanges:
    """Micro-batch output: staged tables and metadata (`notes`) for the stream's main table."""

    tables: Mapping[str, StoredTable]
    notes: Mapping[str, Any] = field(default_factory=dict)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table: str = "stg_discharges",
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, using the schema of `table`.

    A backlog is processed in micro-batches of about `bytes_per_batch`, regardless of file age.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table]).parquet(str(path))


def start_publishing(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    table: str,
    stage_batch: Callable[[DataFrame], MicroBatchChanges],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that publishes the output of `stage_batch` for each micro-batch.

    The query triggers every `interval`. If that is None, it processes all available data and stops.

    The query ID, batch ID and offsets checksum are committed with `table` in the same release as
    the batch's changes, so replays after a restart are idempotent. If the checkpoint is lost or
    replaced, they no longer match and the query fails instead of skipping or duplicating rows.
    Multiple streams can share a `warehouse`; a lock serializes those with the same `table`.
    """
    progress_key = f"last_batch_of_{stream_name}"
    checkpoint_dir = f"_streams/{stream_name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_commit = {
            "query": json.loads(
                warehouse.folder.read_text(f"{checkpoint_dir}/metadata")
            )["id"],
            "batch": batch_id,
            "input": crc32(
                warehouse.folder.read_text(
                    f"{checkpoint_dir}/offsets/{batch_id}"
                ).encode()
            ),
        }
        last_commit = warehouse.note(
            table, progress_key, current_commit | {"batch": -1}
        )
        if current_commit == last_commit:
            # Already published, but Spark only saves aggregation state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        if (current_commit["query"], batch_id) != (
            last_commit["query"],
            last_commit["batch"] + 1,
        ):
            raise RuntimeError(
                f"the saved progress of stream {stream_name!r} does not fit {table}"
            )
        with warehouse.lock_for(table):
            changes = stage_batch(batch_df)
            warehouse.publish(
                changes.tables, {table: {**changes.notes, progress_key: current_commit}}
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/{checkpoint_dir}")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )
