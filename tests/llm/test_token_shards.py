"""Lossless round-trip tests for Re-Pair compression and token shard files."""

import random
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    frame,
    generate_text,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.queries import stored_token_ids
from wardbook.llm.tables import read_corpus_table
from wardbook.llm.tokens.definition import TokenizerDefinition
from wardbook.llm.tokens.re_pair import Grammar, compress
from wardbook.llm.tokens.shards import (
    read_shard_index,
    read_token_ranges,
    read_token_shards,
    write_token_shards,
)


def encode_with_eos(texts):
    tokenizer = Tokenizer.from_str(TokenizerDefinition.load().content)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 300))),
    st.data(),
)
def test_compression_round_trips_any_token_range(runs, data):
    ids = np.array(
        [token_id for run, repeats in runs for token_id in run * repeats], np.int32
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(grammar)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("vocabulary", [50, 200_000])
def test_repeats_compress_to_nested_rules_with_random_access(vocabulary):
    rng = np.random.default_rng(0)
    repeated = np.tile(rng.integers(0, 50, 100), 2_000)
    noise = rng.integers(0, vocabulary, 60_000)
    ids = np.concatenate([repeated, noise]).astype(np.int32)
    grammar = compress(ids)
    assert len(grammar.sequence) < 65_000 and grammar.lengths.max() >= 50
    assert len(set(map(tuple, grammar.rules.tolist()))) == len(grammar.rules)
    assert (Grammar.from_bytes(grammar.to_bytes()).expand(0, len(ids)) == ids).all()
    grammar.sequence[:-1_000] = 0
    assert (grammar.expand(len(ids) - 300, len(ids)) == ids[-300:]).all()


def test_documents_and_ranges_round_trip_in_doc_id_order(
    spark, tmp_path, without_broadcast
):
    rng = random.Random(0)
    output_dir = str(tmp_path / "with space, 100% é")
    texts = [
        "first",
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 40) for _ in range(200)),
        *["same row"] * 50,
    ]
    doc_ids = [None, *range(-5, 203), *[2**62] * 50]
    permutation = rng.sample(range(len(doc_ids)), len(doc_ids))
    docs = create_documents_df(
        spark, [texts[i] for i in permutation], [doc_ids[i] for i in permutation]
    )
    docs = with_extra_columns(docs, "start tie task")
    write_token_shards(
        docs, output_dir, TokenizerDefinition.load(), end_id=2, shard_tokens=1_000
    )

    token_lists = encode_with_eos(texts)
    stored = collect_sorted_rows(
        read_token_shards(spark, output_dir), "start doc_id token_ids"
    )
    assert stored == list(
        zip(accumulate(map(len, token_lists), initial=0), doc_ids, token_lists)
    )
    assert read_shard_index(spark, output_dir).select("file").distinct().count() > 1

    stream = [token for tokens in token_lists for token in tokens]
    nonempty_ranges = [(0, 1), (len(stream) - 9_000, 5_000), (len(stream) - 3, 10)]
    empty_ranges = [(len(stream), 5), (4, 0), (None, 3)]
    ranges = frame(spark, "start long, length long", nonempty_ranges * 2 + empty_ranges)
    expected = [
        (start, length, stream[start : start + length])
        for start, length in nonempty_ranges
    ]
    assert collect_sorted_rows(read_token_ranges(spark, output_dir, ranges)) == expected


def test_out_of_bounds_ranges_are_clamped(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, ["a b c"]),
        tmp_path,
        TokenizerDefinition.load(),
        end_id=2,
    )
    (stream,) = encode_with_eos(["a b c"])
    expected = [
        (-(2**62), 2**62 + 2, stream[:2]),
        (0, 2**62, stream),
        (1, 2**63 - 1, stream[1:]),
    ]
    empty_ranges = [(2**63 - 1, 2**63 - 1), (-(2**63), -1), (-9, 9), (0, None)]
    ranges = frame(
        spark, "start long, length long", [row[:2] for row in expected] + empty_ranges
    )
    assert collect_sorted_rows(read_token_ranges(spark, tmp_path, ranges)) == expected


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path):
    docs = create_documents_df(spark, ["some words"])
    definition = TokenizerDefinition.load()
    write_token_shards(docs, tmp_path, definition, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, tmp_path, definition, end_id=2)
    (shard_path,) = (tmp_path / "shards").iterdir()
    (tmp_path / "shards" / "000000-of-a-lost-executor.repair").write_bytes(
        shard_path.read_bytes()[:9]
    )
    assert read_token_shards(spark, tmp_path).count() == 1
    # Deliberately corrupt the last byte of the shard.
    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(PythonException, match="damaged"):
        read_token_shards(spark, tmp_path).collect()


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, []), tmp_path, TokenizerDefinition.load(), end_id=2
    )
    assert read_token_shards(spark, tmp_path).collect() == []


def test_stored_sample_documents_match_reference_tokenizer(
    spark, sample_dir, without_broadcast, failing_executors
):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id text"
        )
    )
    stored = collect_sorted_rows(stored_token_ids(spark, sample_dir))
    token_lists = encode_with_eos(texts)
    checksums = (crc32(np.array(tokens, "<u4")) for tokens in token_lists)
    offsets = accumulate(map(len, token_lists), initial=0)
    assert stored == list(zip(doc_ids, offsets, map(len, token_lists), checksums))
