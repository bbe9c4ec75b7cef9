"""Tests for the shared helpers against plain Python reference results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import create_documents_df, frame
from tests.made_up import collect_sorted_rows
from wardbook.llm.support.arrays import list_array
from wardbook.llm.support.ordinal_lasso import SparseMatrix, fit_ordinal_lasso, sigmoid
from wardbook.llm.support.samples import bounded_sample, sample_labelled_texts
from wardbook.llm.support.words import alphanumeric_words, split_words
from wardbook.llm.support.workers import map_texts


@settings(deadline=None)
@given(st.lists(st.text("aB é\0病", max_size=40), max_size=6))
def test_split_words_matches_regex_and_hashes_are_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], b" ")
    expected = [re.findall(b"[^ ]+", text.encode().lower()) for text in texts]
    assert list_array(words.offsets, words.as_binary()).to_pylist() == expected
    word_hash_pairs = set(zip(words.as_binary().to_pylist(), words.hashes().tolist()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(words.hashes().tolist()))
    )


def test_alphanumeric_words_splits_on_unicode_punctuation():
    words = (
        alphanumeric_words(pa.array(["“Größe”—ДА…no1"])).as_binary().cast(pa.string())
    )
    assert words.to_pylist() == ["größe", "да", "no1"]


def test_ordinal_lasso_recovers_sparse_model():
    rng = np.random.default_rng(0)
    dense = (rng.random((20_000, 30)) < 0.3).astype(float)
    true_weights = np.array([2, -1.5, 1, *[0] * 27])
    true_thresholds = np.array([-1, 0.5, 2])
    exceedance_probs = sigmoid((dense @ true_weights)[:, None] - true_thresholds)
    grades = (rng.random((len(dense), 1)) < exceedance_probs).sum(axis=1)
    features = SparseMatrix(dense.shape, *np.nonzero(dense), dense[dense > 0])

    thresholds, weights = fit_ordinal_lasso(features, grades, penalty=110)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert weights == pytest.approx(true_weights, abs=0.2)
    assert thresholds == pytest.approx(true_thresholds, abs=0.15)
    assert (
        fit_ordinal_lasso(features, grades, penalty=110, lowest_weight=0)[1].min() == 0
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    lowest_hash_rows = collect_sorted_rows(df.orderBy(F.xxhash64("id")).limit(20))
    assert (
        collect_sorted_rows(bounded_sample(df.repartition(7), "id", 20))
        == lowest_hash_rows
    )


def test_labelled_sample_drops_conflicting_labels_and_deduplicates_ids(spark):
    docs = create_documents_df(
        spark, ["b", "a", "c", None, "e", "f"], [1, 1, 2, 3, 4, None]
    )
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    examples = sample_labelled_texts(
        docs, frame(spark, "doc_id long, mark int", labels), "mark", 10
    )
    assert collect_sorted_rows(examples) == [(1, 1, "a"), (3, 0, "")]


def test_map_texts_replaces_invalid_utf8(spark):
    df = spark.range(1).select(F.lit(b"a\xff\xe7").cast("string").alias("text"))
    result = df.select(map_texts(spark, lambda texts: texts, "text", "string"))
    assert collect_sorted_rows(result) == [("a" + "\N{REPLACEMENT CHARACTER}" * 2,)]


def test_worker_memory_does_not_accumulate_across_slices(spark):
    def measure_and_allocate(texts):
        allocated_bytes = pa.array([pa.total_allocated_bytes()] * len(texts))
        padding = pa.array([bytes(2**20)] * len(texts))
        return pa.StructArray.from_arrays(
            [allocated_bytes, padding], ["held", "padding"]
        )

    df = spark.range(40, numPartitions=1).selectExpr("string(id) AS text")
    result_col = map_texts(
        spark, measure_and_allocate, "text", "held long, padding binary", slice_bytes=1
    )
    memory_usage = [
        size for (size,) in collect_sorted_rows(df.select(result_col["held"]))
    ]
    assert len(memory_usage) == 40 and memory_usage[-1] - memory_usage[0] < 8 * 2**20
