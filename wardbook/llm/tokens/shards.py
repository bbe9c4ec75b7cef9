"""Store a corpus as one stream of token ids, split into Re-Pair-compressed shards.

The output folder contains `shards/`, with one shard file per task, and `index/`, a Parquet table
of each shard's offset in its file and in the stream. The shard layout is little-endian:

    8 bytes      "REPAIR" and the two-byte format version, 1
    2 x uint32   the CRC-32 of the fields below, and the document count, n
    n x int64    the document ids
    n x int64    each document's end offset within the shard
    n x uint8    1 if the id is null; zero-padded to a multiple of 8 bytes
    remainder    the grammar, serialised by `Grammar.to_bytes`
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.support.arrays import list_array, list_parts, pack_uint32_lists
from wardbook.llm.support.columns import shuffle_partitions, sanitise_text
from wardbook.llm.support.task_files import attempt_file_name, create_file, open_file
from wardbook.llm.support.workers import prepare_workers, iter_slices
from wardbook.llm.tokens.definition import TokenizerDefinition
from wardbook.llm.tokens.library_encoder import LibraryEncoder
from wardbook.llm.tokens.re_pair import Grammar, compress
from wardbook.operators.pinning import pin_as_table
from wardbook.sources.files import HadoopDirectory

_MAGIC = b"REPAIR\x01\x00"
_HEADER = struct.Struct("<8sII")
_SLICE_BYTES = 2 * 2**20
_TOKENS_PER_CELL = 2**20
_INDEX_SCHEMA = (
    "file string, offset long, size long, n_documents long, n_tokens long, start long"
)


@dataclass(frozen=True)
class Shard:
    doc_ids: pa.Int64Array
    offsets: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        count = len(self.doc_ids)
        body = b"".join(
            [
                self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                self.offsets[1:].astype("<i8").tobytes(),
                self.doc_ids.is_null().to_numpy(False).tobytes() + bytes(-count % 8),
                self.grammar.to_bytes(),
            ]
        )
        return _HEADER.pack(_MAGIC, zlib.crc32(body), count) + body

    @classmethod
    def read(cls, folder: str, file: str, offset: int, size: int) -> "Shard":
        with open_file(folder, file) as source:
            content = source.read_at(size, offset)
        magic, checksum, count = _HEADER.unpack_from(content)
        body = memoryview(content)[_HEADER.size :]
        if magic != _MAGIC or checksum != zlib.crc32(body):
            raise ValueError(
                f"the shard at byte {offset} of {folder}/{file} is damaged"
            )
        ids, ends = np.frombuffer(body, "<i8", 2 * count).reshape(2, count)
        is_null = np.frombuffer(body, bool, count, 16 * count)
        grammar = Grammar.from_bytes(body[17 * count + -count % 8 :])
        return cls(pa.array(ids, mask=is_null), np.append(0, ends), grammar)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    definition: TokenizerDefinition,
    end_id: int,
    shard_tokens: int = 2**20,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    Null text is treated as empty and stored as just `end_id`. Null ids sort first. Rows with
    duplicate ids are all stored, ordered by text hash. Other columns are ignored.
    A shard is closed after the document that brings it to `shard_tokens`. The index is written last
    and makes the shards visible to readers. Raises `FileExistsError` if an index already exists.
    """
    spark = docs.sparkSession
    target = HadoopDirectory(docs.sparkSession, folder)
    if target.has("index"):
        raise FileExistsError(f"{target.path} holds token shards already")
    prepare_workers(spark)
    encoder, folder = (
        spark.sparkContext.broadcast(LibraryEncoder(definition)),
        target.path,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], _SLICE_BYTES)
        )
        encoded = (_encode_batch(chunk, encoder.value, end_id) for chunk in chunks)
        return _write_file(
            folder, map(_compress_shard, _rebatch_into_shards(encoded, shard_tokens))
        )

    # Salt the sort key with the partition id so heavily duplicated rows can be split across tasks.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitise_text("text").alias("text"))
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .orderBy("doc_id", "tie", "origin")
        .select("doc_id", "text")
    )
    shards = pin_as_table(
        sorted_docs.mapInArrow(write_partition, f"{_INDEX_SCHEMA}, task long")
    ).rows
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    # Safe to broadcast: one row per task, so the size is bounded by config, not by data volume.
    task_offsets = F.broadcast(
        task_totals.select("task", preceding_tokens.alias("before"))
    )
    index = shards.join(task_offsets, "task").withColumn(
        "start", F.expr("before + start")
    )
    index.drop("task", "before").write.parquet(f"{folder}/index")


def read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's `file`, `offset` and `size` in bytes, `n_documents`, `n_tokens`, `start`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_shards(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read every stored document's `doc_id`, `start` offset in the stream and `token_ids`.

    `token_ids` is an array or, if `packed`, a binary of little-endian unsigned 32-bit integers.
    """
    folder = HadoopDirectory(spark, folder).path
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.read(folder, entry["file"], entry["offset"], entry["size"])
            token_lists = list_array(
                shard.offsets, shard.grammar.expand(0, len(shard.grammar))
            )
            ids = pack_uint32_lists(token_lists) if packed else token_lists
            starts = entry["start"] + shard.offsets[:-1]
            yield pa.record_batch(
                {"doc_id": shard.doc_ids, "start": starts, "token_ids": ids}
            )

    index = read_shard_index(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    ids_type = "binary" if packed else "array<int>"
    return index.mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {ids_type}"
    )


def read_token_ranges(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """Read the `token_ids` of each distinct (`start`, `length`) stream range by random access.

    Only shards that overlap a range are opened, and only the symbols covering it are expanded.
    Ranges are clipped to the stream; those that end up empty or have a null bound produce no row.
    """
    folder = HadoopDirectory(spark, folder).path
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_shard = lru_cache(maxsize=1)(partial(Shard.read, folder))
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                grammar = load_shard(row["file"], row["offset"], row["size"]).grammar
                ids = grammar.expand(
                    row["low"] - row["base"], row["high"] - row["base"]
                )
                keys = batch.select(["start", "length", "low"]).slice(i, 1)
                yield keys.append_column(
                    "ids", list_array(np.array([0, len(ids)]), ids)
                )

    def explode_cells(df: DataFrame, start: str, stop: str) -> DataFrame:
        cells = f"sequence({start} DIV {_TOKENS_PER_CELL}, ({stop} - 1) DIV {_TOKENS_PER_CELL})"
        return df.filter(f"{start} < {stop}").selectExpr(
            "*", f"explode({cells}) AS cell"
        )

    shards = read_shard_index(spark, folder).withColumnRenamed("start", "base")
    stream_end = F.lit(shards.agg(F.sum("n_tokens")).first()[0] or 0)
    distinct = ranges.selectExpr(
        "bigint(start) AS start", "bigint(length) AS length"
    ).distinct()
    stop = F.least(F.try_add("start", "length"), stream_end)
    clipped_ranges = distinct.filter("start IS NOT NULL AND length > 0").withColumn(
        "stop", stop
    )

    # Binned range join. To avoid duplicates, keep a match only in the cell where its overlap starts.
    segments = (
        explode_cells(clipped_ranges, "greatest(start, 0)", "stop")
        .join(explode_cells(shards, "base", "base + n_tokens"), "cell")
        .withColumn("low", F.expr("greatest(start, base)"))
        .withColumn("high", F.expr("least(stop, base + n_tokens)"))
        .filter(f"low < high AND low DIV {_TOKENS_PER_CELL} = cell")
        .repartitionByRange(shuffle_partitions(spark), "low", "high")
        .sortWithinPartitions("low")
        .mapInArrow(read_partition, "start long, length long, low long, ids array<int>")
    )
    ordered = F.sort_array(F.collect_list(F.struct("low", "ids")))
    return segments.groupBy("start", "length").agg(
        F.flatten(ordered["ids"]).alias("token_ids")
    )


def _encode_batch(
    docs: pa.RecordBatch, encoder: LibraryEncoder, end_id: int
) -> pa.RecordBatch:
    offsets, ids = list_parts(encoder.encode(docs["text"]))
    terminated_ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
    token_lists = list_array(offsets + np.arange(len(offsets)), terminated_ids)
    return pa.record_batch({"doc_id": docs["doc_id"], "ids": token_lists})


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            offsets, _ = list_parts(batch["ids"])
            n_docs = min(int(np.searchsorted(offsets, remaining_tokens)), len(batch))
            buffer.append(batch[:n_docs])
            batch = batch[n_docs:]
            remaining_tokens = remaining_tokens - offsets[n_docs]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _compress_shard(docs: pa.RecordBatch) -> Shard:
    offsets, ids = list_parts(docs["ids"])
    return Shard(docs["doc_id"], offsets, compress(ids.to_numpy()))


def _write_file(folder: str, shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
    """Write a task's shards, if any, and yield their index rows with a task-relative `start`."""
    first = next(shards, None)
    if first is None:
        return
    name = f"shards/{attempt_file_name('.repair')}"
    task = TaskContext.get().partitionId()
    entries, start = [], 0
    with create_file(folder, name) as file:
        for shard in chain([first], shards):
            location = {
                "file": name,
                "offset": file.tell(),
                "size": file.write(shard.to_bytes()),
            }
            counts = {"n_documents": len(shard.doc_ids), "n_tokens": len(shard.grammar)}
            entries.append(location | counts | {"start": start, "task": task})
            start += len(shard.grammar)
    yield pa.RecordBatch.from_pylist(entries)
