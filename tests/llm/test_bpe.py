"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    frame,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.queries import encoded_documents
from wardbook.llm.tables import read_corpus_table
from wardbook.llm.tokens.bpe import build_lexicon, decode_ids, encode_texts
from wardbook.llm.tokens.definition import TokenizerDefinition
from wardbook.llm.tokens.library_encoder import LibraryEncoder
from wardbook.llm.tokens.merges import MergeRules
from wardbook.llm.tokens.transducer import Transducer, compile_transducer

# Fragments whose tokenization depends on adjacent characters or the Unicode version.
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "'",
        "’",
        " ",
        "\n",
    ),
    *(
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200b",
        "\u0301",
        "\u0338",
        "\u030c",
        "J",
        "e",
        "=",
        "1",
    ),
    *(
        "²",
        "٣",
        "Ⅷ",
        "İ",
        "ẞ",
        "Σ",
        "\u212a",
        "\u212b",
        "ǅ",
        "\u1100",
        "\u1161",
        "\u11a8",
        "가",
    ),
    "😷",
]


@pytest.fixture(scope="module")
def definition():
    return TokenizerDefinition.load()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition.content)


@pytest.fixture(scope="module")
def encoder(definition):
    return LibraryEncoder(definition)


def reference_token_ids(tokenizer, texts):
    texts = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_tokenization_matches_reference(library, encoder, texts):
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(library, texts)


@pytest.mark.slow
def test_encoding_matches_reference_for_first_two_unicode_planes(library, encoder):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    texts = [
        " ".join(f"{c}a{c}." for c in characters[start::64]) for start in range(64)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_bpe_merges_match_reference_for_short_and_long_words(definition, library):
    rng = random.Random(0)
    lengths = [*range(1, 140), 3_000]
    words = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "!?", "theré")
        for n in lengths
    ]
    token_ids = MergeRules(definition.parsed()["model"]).encode(
        pa.array(words, pa.binary())
    )
    assert token_ids.to_pylist() == reference_token_ids(library, words)


def test_transducer_is_minimal_and_rejects_unknown_words(tmp_path):
    def build_transducer(entries):
        path = tmp_path / f"{len(entries)}.arrow"
        path.write_bytes(compile_transducer(entries.items()))
        return Transducer(str(path))

    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    query_words = [
        *entries,
        b"wal",
        b"walke",
        b"walks",
        b"walkings",
        b"",
        b"\xff" * 500,
    ]
    found_mask, ids = build_transducer(entries).look_up(pa.array(query_words))
    assert found_mask.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == list(entries.values())
    # States: initial, four for the stem letters, one each after "e", "i" and "in", pre-final, final.
    assert build_transducer(entries).states == 10
    assert not build_transducer({}).look_up(pa.array(query_words))[0].any()


@pytest.mark.parametrize("counted", [0, 100])
def test_edge_case_texts_round_trip_regardless_of_lexicon(
    spark, definition, library, counted
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        "".join(EDGE_CASE_FRAGMENTS),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, texts, [None] * 10), "token_ids decoded word"
    )
    encoded_df = encode_texts(docs, build_lexicon(docs.limit(counted), definition))
    actual = (
        decode_ids(encoded_df, definition)
        .select("token_ids", "decoded", "word")
        .collect()
    )
    expected = reference_token_ids(library, texts)
    assert actual == [(ids, library.decode(ids, False), "mine") for ids in expected]


def test_unknown_and_null_ids_are_skipped(spark, definition):
    df = frame(
        spark, "token_ids array<int>", [([0, 60_000, None, -1, 49_407],), (None,)]
    )
    assert collect_sorted_rows(decode_ids(df, definition), "decoded") == [
        ("",),
        ("! <|endoftext|>",),
    ]


def test_unsupported_tokenizer_encodes_via_library_but_cannot_build_lexicon(spark):
    byte_bpe = TokenizerDefinition.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = reference_token_ids(Tokenizer.from_str(byte_bpe.content), ["Two  words"])
    assert (
        LibraryEncoder(byte_bpe).encode(pa.array(["Two  words"])).to_pylist()
        == expected
    )
    with pytest.raises(ValueError, match="supported"):
        build_lexicon(create_documents_df(spark, []), byte_bpe)


def test_sample_documents_match_reference_tokenizer(spark, sample_dir, library):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id text"
        )
    )
    expected = [
        (
            doc_id,
            len(tokens),
            sha256(np.array(tokens, "<u4")).hexdigest(),
            sha256(library.decode(tokens, False).encode()).hexdigest(),
        )
        for doc_id, tokens in zip(doc_ids, reference_token_ids(library, texts))
    ]
    assert collect_sorted_rows(encoded_documents(spark, sample_dir)) == expected
