"""Naive Bayes language classifier over the byte trigrams of a text's words."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column, alias_columns
from wardbook.llm.support.arrays import (
    byte_parts,
    list_array,
    struct_array,
    segment_sums,
)
from wardbook.llm.support.columns import sanitise_text
from wardbook.llm.support.words import CharacterClassifier, byte_windows
from wardbook.llm.support.workers import map_texts, prepare_workers, iter_slices

# The standard tag for an undetermined language, used here for any language not in the model.
UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.01
# Trigrams overlap, so each byte would otherwise count as evidence three times.
_OVERLAP = 3
_LETTERS = CharacterClassifier(
    lambda character: unicodedata.category(character)[0] in "LM"
)


@dataclass(frozen=True)
class TextModel:
    """Trigram model; `log_ratios[language, bucket]` is the log probability relative to uniform."""

    languages: Sequence[str]
    log_ratios: np.ndarray

    @property
    def classes(self) -> list[str]:
        return [UNDETERMINED, *self.languages]

    def evidence(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return a struct of the text's `letter_bytes` and `log_likelihoods`, in `classes` order."""
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def score_texts(texts: pa.Array) -> pa.Array:
            offsets, buckets = _hash_trigrams(texts)
            scores = [
                segment_sums(ratios.take(buckets), offsets) / _OVERLAP
                for ratios in broadcast_ratios.value
            ]
            matrix = np.column_stack([np.zeros(len(texts)), *scores])
            log_likelihoods = list_array(
                np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
            )
            return struct_array(
                letter_bytes=np.diff(offsets), log_likelihoods=log_likelihoods
            )

        return map_texts(
            spark, score_texts, text, "letter_bytes long, log_likelihoods array<double>"
        )


def primary_language(tag: ColumnOrName) -> Column:
    """Return the lowercase primary subtag of a tag such as `pt-BR`, or null if there is none."""
    subtag = F.regexp_substr(F.trim(as_column(tag).cast("string")), F.lit("^[A-Za-z]+"))
    return F.lower(subtag)


def fit_text_model(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> TextModel:
    """Fit the model by counting trigrams in the full text of every document with a language tag.

    Tasks count into a fixed-size table, so the model is 256 KiB per language for any corpus.
    Raises ValueError if there are more than `MAX_LANGUAGES` languages. If there are none, the model
    classifies every text as undetermined.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        *alias_columns(language=primary_language(language), text=sanitise_text(text))
    )
    labelled = labelled.filter(F.col("language") != UNDETERMINED)
    tags = labelled.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(tags) > MAX_LANGUAGES:
        raise ValueError(f"{language!r} has more than {MAX_LANGUAGES} languages")
    languages = sorted(row.language for row in tags)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            offsets, buckets = _hash_trigrams(chunk["text"])
            language_ids = pc.index_in(
                chunk["language"], pa.array(languages)
            ).to_numpy()
            np.add.at(
                counts,
                np.repeat(language_ids * _BUCKETS, np.diff(offsets)) + buckets,
                1,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts[cells]})

    partial_counts = labelled.mapInArrow(count_trigrams, "cell long, uses long")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log((1 - _SMOOTHING_WEIGHT) * _BUCKETS * probs + _SMOOTHING_WEIGHT),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the hash bucket of the trigram centred on each letter byte."""
    byte_offsets, data = byte_parts(pc.utf8_lower(texts))
    letters = np.insert(data * _LETTERS.of_bytes(data), byte_offsets[:-1], 0)
    starts = np.flatnonzero(letters[1:] != 0)
    trigrams = byte_windows(letters, "<u4")[starts] & np.uint32(0xFFFFFF)
    buckets = trigrams * _HASH_FACTOR >> np.uint32(32 - _BUCKET_BITS)
    return np.searchsorted(
        starts, byte_offsets + np.arange(len(byte_offsets))
    ), buckets.astype(np.intp)
