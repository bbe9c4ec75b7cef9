"""Detect word n-gram overlap between documents and benchmark items."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.llm.decontamination.wu_manber import PatternSet
from wardbook.llm.support.arrays import (
    list_array,
    list_parts,
    offsets_from_sizes,
    parent_indices,
    ranges,
    struct_array,
    segment_sums,
    value_counts,
)
from wardbook.llm.support.columns import sanitise_text, with_struct_fields
from wardbook.llm.support.words import Words, split_words
from wardbook.llm.support.workers import prepare_workers, iter_slices
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, pin, pin_as_table

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_TYPE = (
    "struct<n_words: long, n_hit: long, hit_spans: array<struct<start: long, length: long>>,"
    " item_ids: array<string>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    ngram_size: int = 10,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` for each full text.

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. An
    n-gram is `ngram_size` consecutive words of a benchmark item (`item_id`, `text`), or the whole
    item if it is shorter. A word is a hit if a matching n-gram covers it. `hit_spans` holds the
    zero-based `start` and the `length`, in words, of each run of hits. `item_ids` holds the ids of
    the matched items as sorted strings.

    A null text has no words. Items that share an id count as one, and a null id becomes an empty
    string. Rows are searched independently, including duplicates. Existing columns with the output
    names are overwritten. The benchmark is broadcast one block of `block_bytes` at a time, and the
    documents are scanned once per block. With a single block, the documents are not shuffled.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    df = docs.select(*alias_columns(row=F.struct("*"), text=sanitise_text(text_col)))
    df = df.withColumn("digest", F.sha2("text", 256))

    def broadcast_index(block: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(
            _BenchmarkIndex(block.toArrow(), ngram_size)
        )

    prior_overlap = None
    *earlier_blocks, last_block = _split_into_blocks(benchmark, block_bytes)
    for index in map(broadcast_index, earlier_blocks):
        matched = _with_overlap(df, index, prior_overlap).filter("overlap.n_hit > 0")
        prior_overlap = pin_as_table(
            matched.select("digest", "overlap").dropDuplicates(["digest"])
        )
        index.destroy()

    overlap_df = _with_overlap(df, broadcast_index(last_block), prior_overlap)
    annotated = with_struct_fields(overlap_df, F.col("overlap"), within="row")
    return annotated.withColumn("contaminated", F.col("n_hit") > 0)


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the distinct items into blocks, each verified to fit `block_bytes` or hold one item."""
    columns = alias_columns(
        item_id=sanitise_text("item_id"), text=sanitise_text("text")
    )
    items = pin(benchmark.select(*columns).distinct())
    if items.size_in_bytes <= block_bytes:
        return [items.rows]
    n_blocks = math.ceil(1.2 * items.size_in_bytes / block_bytes)
    size_bytes = F.sum(F.octet_length("item_id") + F.octet_length("text"))
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        fits = (size_bytes <= block_bytes) | (F.count("*") == 1)
        blocks = (
            items.rows.groupBy(block_id.alias("number"))
            .agg(fits.alias("fits"))
            .collect()
        )
        if all(row.fits for row in blocks):
            return [items.rows.filter(block_id == row.number) for row in blocks]
        n_blocks = 2 * n_blocks + 1


def _with_overlap(
    df: DataFrame, index: Broadcast, prior_overlap: Pinned | None
) -> DataFrame:
    """Add each text's `overlap` with one benchmark block, merged with that of earlier blocks."""

    def search_batch(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, 2**22)
        return pa.concat_arrays(
            [
                index.value.overlap(texts[chunk], spans[chunk], item_ids[chunk])
                for chunk in chunks
            ]
        )

    if prior_overlap is None:
        df = df.withColumn("overlap", F.lit(None).cast(_OVERLAP_TYPE))
    else:
        df = lookup(df, prior_overlap, "digest")
    prior_cols = (
        F.coalesce(f"overlap.{name}", F.array()) for name in ("hit_spans", "item_ids")
    )
    overlap = F.arrow_udf(search_batch, _OVERLAP_TYPE)("text", *prior_cols)
    return with_struct_fields(df, F.struct(overlap.alias("overlap")))


class _BenchmarkIndex:
    """An n-gram index of one benchmark block, stored as patterns of dictionary-encoded words."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        encoded = words.as_binary().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())

        # Build one table per pattern length, since a single short pattern would cap every shift.
        self._tables: list[tuple[PatternSet, pa.ListArray]] = []
        lengths = np.minimum(words.counts, ngram_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_idx] - length + 1
            patterns = PatternSet(
                symbols, ranges(words.offsets[item_idx], ngram_counts), length
            )
            pattern_ids, pattern_items = _distinct_pairs(
                patterns.numbers, np.repeat(item_idx, ngram_counts)
            )
            self._tables.append(
                (
                    patterns,
                    list_array(
                        offsets_from_sizes(np.bincount(pattern_ids)), pattern_items
                    ),
                )
            )

    def overlap(
        self, texts: pa.Array, prior_spans: pa.ListArray, prior_item_ids: pa.ListArray
    ) -> pa.StructArray:
        words = split_words(texts, _SEPARATORS)
        is_hit = np.zeros(len(words.starts), bool)
        offsets, spans = list_parts(prior_spans)
        starts, lengths = (field.to_numpy() for field in spans.flatten())
        is_hit[ranges(words.offsets[parent_indices(offsets)] + starts, lengths)] = True
        offsets, item_ids = list_parts(prior_item_ids)
        match_tables = [
            pa.table(
                {"text": parent_indices(offsets), "item_id": item_ids.cast(pa.string())}
            )
        ]

        for length, starts, matches in self._occurrences(words):
            for i in range(length):
                is_hit[starts + i] = True
            match_tables.append(matches)

        runs = Words.split(words.offsets, is_hit, is_hit)
        starts = runs.starts - words.offsets[parent_indices(runs.offsets)]
        return struct_array(
            n_words=words.counts,
            n_hit=segment_sums(runs.sizes, runs.offsets),
            hit_spans=list_array(
                runs.offsets, struct_array(start=starts, length=runs.sizes)
            ),
            item_ids=_items_per_text(pa.concat_tables(match_tables), len(texts)),
        )

    def _occurrences(self, words: Words) -> Iterator[tuple[int, np.ndarray, pa.Table]]:
        """Yield each n-gram length with its match offsets and matched (text, item) pairs."""
        symbols = words.positions_in(self._vocabulary)
        for patterns, items_by_pattern in self._tables:
            starts, pattern_ids = patterns.search(symbols)
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            within_text = starts + patterns.length <= words.offsets[text_idx + 1]
            text_idx, pattern_ids = _distinct_pairs(
                text_idx[within_text], pattern_ids[within_text]
            )
            offsets, item_idx = list_parts(items_by_pattern.take(pattern_ids))
            text_idx, item_idx = _distinct_pairs(
                text_idx[parent_indices(offsets)], item_idx.to_numpy()
            )
            matches = pa.table(
                {"text": text_idx, "item_id": self._item_ids.take(item_idx)}
            )
            yield patterns.length, starts[within_text], matches


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs, _ = value_counts(first.astype(np.int64) << 32 | second)
    return packed_pairs >> 32, packed_pairs.astype(np.int32)


def _items_per_text(matches: pa.Table, n_texts: int) -> pa.ListArray:
    distinct = matches.group_by(["text", "item_id"], use_threads=False).aggregate([])
    ordered = distinct.sort_by([("text", "ascending"), ("item_id", "ascending")])
    offsets = np.searchsorted(ordered["text"].to_numpy(), np.arange(n_texts + 1))
    return list_array(offsets, ordered["item_id"].combine_chunks())
