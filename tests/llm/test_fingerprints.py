"""Tests for Merkle tree fingerprints against a pure-Python reference implementation."""

import random
from hashlib import sha256

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    frame,
    generate_text,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)


def plain_root(text):
    def hash_node(level, content):
        return sha256(f"{level}{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += hash_node("P", line)
        if not line or hash_node("P", line) < "2":
            sections.append("")
    return hash_node(
        "D", "".join(hash_node("S", section) for section in sections if section)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark, capsys):
    many_lines = "\n".join(map(str, range(100_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        many_lines,
    ]
    docs = with_extra_columns(
        create_documents_df(spark, texts, [None] * 15), "tree fingerprint hash"
    )
    fingerprinted_df = fingerprint_documents(docs.repartition(2))
    expected = sorted((plain_root(text), "mine") for text in texts)
    assert collect_sorted_rows(fingerprinted_df, "fingerprint hash") == expected
    assert len(set(map(plain_root, texts))) == len({text or "" for text in texts})
    fingerprinted_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert fingerprint_documents(docs.limit(0)).isEmpty()


def test_similarity_is_fraction_of_shared_paragraph_content(spark):
    pairs = [
        ("abc\nd", "abc\nd"),
        ("abc\nd", "abc\nefg"),
        ("abc", "abd"),
        (None, ""),
        ("", "a"),
    ]
    trees_df = frame(spark, "a string, b string", pairs).withColumns(
        {name: merkle_tree(name) for name in "ab"}
    )
    actual = [
        value for (value,) in trees_df.select(tree_similarity("a", "b")).collect()
    ]
    assert actual == pytest.approx([1, 4 / 10, 0, 1, 0])


def test_diff_locates_edits_and_insertion_preserves_other_section_hashes(spark):
    lines = generate_text(random.Random(0), 5_000).split("\n")
    edited_lines = ["inserted 😷", *lines[:50], "changed", *lines[51:]]
    before = {1: "\n".join(lines), 2: "same", 3: "a\nb", 4: "gone", None: "a"}
    after = {1: "\n".join(edited_lines), 2: "same", 3: "b\na", 5: None, None: "a\na"}
    old_df, new_df = (
        fingerprint_documents(
            create_documents_df(spark, [*texts.values()] * 2, [*texts] * 2)
        )
        for texts in (before, after)
    )
    edits = [
        (
            doc_id,
            change,
            ((before if change == "removed" else after)[doc_id] or "")[
                offset : offset + length
            ],
        )
        for doc_id, change, offset, length in collect_sorted_rows(
            diff_paragraphs(old_df, new_df)
        )
    ]
    assert edits == [
        (None, "added", "a"),
        (1, "added", "inserted 😷"),
        (1, "added", "changed"),
        (1, "removed", lines[50]),
        (4, "removed", "gone"),
        (5, "added", ""),
    ]
    section_hashes = [
        set(df.select("tree.sections.hash").first()[0]) for df in (old_df, new_df)
    ]
    assert (
        len(section_hashes[0]) > 15 and len(section_hashes[0] - section_hashes[1]) <= 3
    )
