"""Compute checksums of formatted conversations to audit an export against its source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.llm.chat.template import ChatTemplate, extract_trained_text
from wardbook.llm.support.workers import prepare_workers

_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Hash the output of `format_conversations` per `conv_id`, using only its text and loss mask.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` turns, and
    `loss_sha256` hashes the `loss_chars` code points inside the loss spans. Parts are parsed before
    the shuffle. Hashing needs them in order, so it streams each conversation through a single
    task, holding one batch in memory at a time.
    """
    prepare_workers(formatted.sparkSession)
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _compute_digests(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    parts = formatted.withColumn("turns", template.parse("text")).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.expr(
            r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS lines"
        ),
        extract_trained_text("text", "loss_spans").alias("trained"),
        F.length("text").alias("size"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.drop("part").mapInArrow(hash_partition, schema)


def _compute_digests(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["trained"].encode())
        row["n_turns"] += part["n_turns"]
        row["loss_chars"] += len(part["trained"])
        row["formatted_chars"] += part["size"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
