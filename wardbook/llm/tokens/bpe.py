"""BPE encoding and decoding, with a lexicon of frequent corpus words to speed up encoding."""

import posixpath
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.support.arrays import pack_uint32_lists, struct_array
from wardbook.llm.support.columns import sanitise_text, with_struct_fields
from wardbook.llm.support.workers import (
    map_texts,
    prepare_workers,
    release_memory,
    write_shared_file,
    iter_slices,
)
from wardbook.llm.tokens.definition import TokenizerDefinition
from wardbook.llm.tokens.merges import MergeRules
from wardbook.llm.tokens.transducer import (
    MAX_WORD_BYTES,
    Transducer,
    compile_transducer,
)
from wardbook.operators.pinning import pin_as_table

# Larger text slices have a lower proportion of distinct words.
_SLICE_BYTES = 2 * 2**20
_SLICE_IDS = 2**17


class Lexicon:
    """A tokenizer with a compiled word list that has been distributed to the executors."""

    def __init__(self, definition: TokenizerDefinition, path: str):
        self.definition, self.path = definition, path

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(SparkFiles.get(posixpath.basename(self.path)))

    @cached_property
    def _merges(self) -> MergeRules:
        return MergeRules(self.definition.parsed()["model"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.definition.split(texts).encode(self._encode_words)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        is_hit, hit_ids = self._transducer.look_up(words)
        miss_ids = self._merges.encode(words.filter(~is_hit))
        take_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(hit_ids) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([hit_ids, miss_ids]).take(take_indices)


def build_lexicon(
    docs: DataFrame,
    definition: TokenizerDefinition,
    text_col: str = "text",
    max_words: int = 150_000,
) -> Lexicon:
    """Compile a lexicon of the `max_words` most frequent words in `docs` and their token ids.

    The lexicon only affects encoding speed, never the ids, so it can be built from any corpus, even
    an empty one. The tokenizer must be a lowercasing BPE with end-of-word suffixes and no decoder.
    """
    spark = docs.sparkSession
    merges = MergeRules(_parse_supported_definition(definition)["model"])
    prepare_workers(spark)
    definition_bc = spark.sparkContext.broadcast(definition)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[0], _SLICE_BYTES):
                counts = definition_bc.value.split(batch[0][row_slice]).word_counts()
                yield pa.record_batch(list(counts), ["word", "uses"])
            release_memory()

    counts = (
        docs.select(sanitise_text(text_col).alias("text"))
        .mapInArrow(count_words, "word binary, uses long")
        .filter(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    words = (
        _most_frequent_words(pin_as_table(counts).rows, max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    entries = dict(zip(words.to_pylist(), merges.encode(words).to_pylist()))
    entries |= {token: [token_id] for token, token_id in definition.special_ids.items()}
    path = write_shared_file(
        spark, "lexicon.arrow", compile_transducer(entries.items())
    )
    spark.sparkContext.addFile(path)
    return Lexicon(definition, path)


def encode_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add a `token_ids` column that encodes each full text, matching the `tokenizers` library.

    The ids are an array, or little-endian uint32 bytes if `packed` is set. With `decode`, the
    output of `decode_ids` is added as well, which avoids a second Python worker.

    No special tokens, truncation or padding are applied, so a null or empty text has no ids. Rows
    are encoded independently, without deduplication or a shuffle. Existing columns with the same
    names as the output columns are replaced.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def encode(texts: pa.Array) -> pa.Array:
        ids = lexicon_bc.value.encode(texts)
        decoded = {"decoded": lexicon_bc.value.definition.decode(ids)} if decode else {}
        return struct_array(
            token_ids=pack_uint32_lists(ids) if packed else ids, **decoded
        )

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * decode
    )
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, encode, text_col, schema, _SLICE_BYTES)
    )


def decode_ids(
    df: DataFrame, definition: TokenizerDefinition, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` column, replacing it if it exists.

    As in the `tokenizers` library with no decoder, tokens are joined with spaces, including special
    tokens. Unknown and null ids are skipped, and a null list is treated as empty.
    """
    _parse_supported_definition(definition)
    prepare_workers(df.sparkSession)
    definition_bc = df.sparkSession.sparkContext.broadcast(definition)

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = iter_slices(id_lists, _SLICE_IDS)
        return pa.concat_arrays(
            [definition_bc.value.decode(id_lists[row_slice]) for row_slice in slices]
        )

    id_lists = F.coalesce(ids_col, F.array()).cast("array<int>")
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(id_lists))


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent words.

    A global top-k sends each task's top words to one task, so a histogram prunes the tail first.
    """
    bucket = F.floor(F.log2("uses"))
    min_bucket = total_words = 0
    for min_bucket, num_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_words := total_words + num_words) >= limit:
            break
    return (
        counts.filter(bucket >= min_bucket).orderBy(F.desc("uses"), "word").limit(limit)
    )


def _parse_supported_definition(definition: TokenizerDefinition) -> dict:
    config = definition.parsed()
    if not definition.can_split or config["decoder"]:
        raise ValueError(
            "only lower-casing BPE tokenizers with word ends are supported"
        )
    return config
