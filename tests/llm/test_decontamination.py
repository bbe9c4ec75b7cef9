"""Tests for Wu-Manber search and benchmark overlap against brute-force implementations."""

import random
import re
from itertools import groupby

import numpy as np
import pytest

from tests.comparing import assert_tables_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    frame,
    run_reference_sql,
    with_extra_columns,
)
from wardbook.llm.decontamination.overlap import find_benchmark_overlap
from wardbook.llm.decontamination.wu_manber import PatternSet
from wardbook.llm.queries import benchmark_overlap
from wardbook.llm.tables import read_corpus_table

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlap(text, items, ngram_size):
    def split_words(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split_words(item)) for item_id, item in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id or "")
            )
    words, hits, matched_ids = split_words(text), set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in item_ids_by_ngram:
                hits.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[words[start : start + length]]
    spans = [
        list(span)
        for is_hit, span in groupby(range(len(words)), hits.__contains__)
        if is_hit
    ]
    return (
        len(words),
        len(hits),
        [(span[0], len(span)) for span in spans],
        sorted(matched_ids),
        bool(hits),
    )


@pytest.mark.parametrize(("length", "alphabet"), [(1, 50), (2, 9), (5, 3), (10, 2)])
def test_every_occurrence_is_found_once(length, alphabet):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, alphabet, 60)
    text = rng.integers(-1, alphabet, 20_000)
    starts = np.arange(len(symbols) - length + 1)
    patterns = PatternSet(symbols, starts, length)
    pattern_ids = {
        tuple(symbols[start : start + length]): patterns.numbers[start]
        for start in starts
    }
    windows = (tuple(text[start : start + length]) for start in range(len(text)))
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert expected and sorted(zip(*patterns.search(text))) == expected


def test_shift_table_skips_most_positions_in_unrelated_text(monkeypatch):
    patterns = PatternSet(np.arange(100), np.arange(91), 10)
    probed_positions = []
    original_buckets = patterns._buckets
    monkeypatch.setattr(
        patterns,
        "_buckets",
        lambda text, positions: probed_positions.extend(positions)
        or original_buckets(text, positions),
    )
    patterns.search(np.random.default_rng(0).integers(0, 5_000, 80_000))
    assert len(probed_positions) < 80_000 / 7


@pytest.mark.parametrize("block_bytes", [2**24, 900])
def test_overlap_matches_brute_force_for_single_and_multiple_blocks(spark, block_bytes):
    rng = random.Random(0)

    def generate_phrase(num_words):
        vocabulary = ["a", "A", "b", "é", "É", "7"]
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", "_", ".\n"])
            for _ in range(num_words)
        )

    items = [
        (rng.choice([None, *range(1, 15)]), generate_phrase(rng.randint(2, 9)))
        for _ in range(14)
    ]
    items += [items[0], (20, None), (21, "?!"), (22, "long7917 long7918 long0")]
    texts = [
        generate_phrase(rng.randrange(30)) for _ in range(200)
    ] * 2 + EDGE_CASE_TEXTS
    docs = with_extra_columns(
        create_documents_df(spark, texts), "n_hit overlap row digest"
    )
    overlap_df = find_benchmark_overlap(
        docs, frame(spark, BENCHMARK_SCHEMA, items), "text", 4, block_bytes
    )
    columns = ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated", "overlap"]
    actual = [
        row[1:] for row in sorted(overlap_df.select("doc_id", *columns).collect())
    ]
    assert actual == [(*reference_overlap(text, items, 4), "mine") for text in texts]


def test_empty_tables(spark):
    docs = create_documents_df(spark, ["two words"], [None])
    empty_benchmark_df = frame(spark, BENCHMARK_SCHEMA, [])
    actual = find_benchmark_overlap(docs, empty_benchmark_df).collect()
    assert actual == [(None, "two words", 2, 0, [], [], False)]
    assert find_benchmark_overlap(
        docs.limit(0), frame(spark, BENCHMARK_SCHEMA, [(1, "two")])
    ).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_dir):
    table_names = ("documents", "benchmark")
    tables = {name: read_corpus_table(spark, sample_dir, name) for name in table_names}
    expected = run_reference_sql("benchmark_overlap", **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(benchmark_overlap(spark, sample_dir).toArrow(), expected)
