"""Write pages to a web archive and read them back by full scan or record lookup.

An archive directory contains `bundles/`, which holds the `.warc.zst` files, and `index/`, a Parquet
table that maps each record to its bundle, frame and offset within that frame.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardbook.llm.archives.records import Capture, build_record, parse_record
from wardbook.llm.archives.seekable import SeekableReader, SeekableWriter
from wardbook.llm.support.columns import shuffle_partitions, sanitise_text
from wardbook.llm.support.task_files import attempt_file_name, create_file, open_file
from wardbook.llm.support.workers import prepare_workers
from wardbook.operators.lookup import lookup
from wardbook.sources.files import HadoopDirectory

_ENTRIES_PER_BATCH = 4096
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "frame_offset": pa.int64(),
        "size": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


@dataclass(frozen=True)
class BundleFormat:
    """Size and compression settings. Small frames speed up lookups; large ones compress better."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    bundle_format: BundleFormat = BundleFormat(),
) -> None:
    """Write one WARC record per row from `page_id`, `url` and `html`, ignoring other columns.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    ID is written as a response and the others as revisits of it. Null IDs sort lowest, and rows
    tied for the highest ID are all responses. Exact duplicate rows write the same record again.
    Null HTML becomes an empty payload, and a null or empty URL becomes `about:blank`.

    Rows are grouped by digest rather than by payload. The index is written last, and bundles are
    not visible to readers until it exists. The write fails if `folder` already has an index.
    """
    spark = pages.sparkSession
    folder = HadoopDirectory(spark, folder).path
    prepare_workers(spark)
    # WARC records use SHA-1 by convention, but it is too weak for deduplication.
    digest = F.unhex(F.sha2("payload", 256))
    captures = pages.select(
        F.col("page_id").cast("long"),
        sanitise_text("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", digest)
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    to_write = lookup(captures, originals, "digest").selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original.page_id, NULL, original) AS original",
    )
    warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_bundles(_iter_rows(batches), folder, warc_date, bundle_format)
        while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)

    to_write.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `record_id`, `page_id`, `bundle`, `frame`, `frame_offset` and `size`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or only those whose `record_id` is in `record_ids`.

    The columns are `record_id`, `record_type`, `page_id`, `url`, the full payload's `payload_bytes`
    and `payload_digest` (hex SHA-1), and `payload` for responses. Revisits instead reference the
    original page and record in `refers_to` and `refers_to_record`. Only frames containing a
    requested record are decompressed, and large bundles are split across tasks.
    """
    prepare_workers(spark)
    index = read_archive_index(spark, folder)
    if record_ids is not None:
        index = lookup(
            index, record_ids.select("record_id").distinct(), "record_id", "semi"
        )
    location_columns = ["bundle", "frame", "frame_offset"]
    return (
        index.select(*location_columns, "size")
        .repartitionByRange(shuffle_partitions(spark), *location_columns)
        .sortWithinPartitions(*location_columns)
        .mapInArrow(
            partial(_read_frames, HadoopDirectory(spark, folder).path),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages as `page_id`, `url` and `html`, resolving revisits to their original payloads."""
    records = read_archive(spark, folder)
    originals = read_archive(
        spark, folder, records.selectExpr("refers_to_record AS record_id")
    )
    payloads = originals.selectExpr(
        "record_id AS refers_to_record", "payload AS original"
    )
    revisits = lookup(
        records.where("record_type = 'revisit'"),
        payloads.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
    )
    responses = records.where("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    pages = responses.union(revisits.select("page_id", "url", "original"))
    return pages.selectExpr("page_id", "url", "string(payload) AS html")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_bundles(
    pages: Iterator[dict], folder: str, warc_date: str, bundle_format: BundleFormat
) -> Iterator[dict]:
    for first_page in pages:
        bundle = f"bundles/{attempt_file_name('.warc.zst')}"
        with create_file(folder, bundle) as file:
            writer = SeekableWriter(
                file, bundle_format.frame_bytes, bundle_format.level
            )
            for page in chain([first_page], pages):
                capture = Capture(page["page_id"], page["url"])
                original = page["original"] and Capture(**page["original"])
                record_id, record = build_record(
                    capture, page["payload"], warc_date, original
                )
                entry = (
                    record_id,
                    capture.page_id,
                    bundle,
                    *writer.append(record),
                    len(record),
                )
                yield dict(zip(_INDEX_SCHEMA.names, entry))
                if file.tell() >= bundle_format.bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with open_file(folder, bundle) as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                spans = map(itemgetter("frame_offset", "size"), frame_entries)
                records = [
                    parse_record(content[offset : offset + size])
                    for offset, size in spans
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
