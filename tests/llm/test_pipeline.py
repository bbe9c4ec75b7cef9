"""Tests for the corpus pipeline, using sample documents with injected synthetic cases."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    create_documents_df,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.tables import read_corpus_table


def test_each_stage_filters_its_target_case_and_keeps_clean_documents(
    spark, tmp_path, sample_dir
):
    table_names = ("documents", "labels", "benchmark")
    tables = {name: read_corpus_table(spark, sample_dir, name) for name in table_names}
    high_quality_docs = tables["documents"].join(
        tables["labels"].filter("quality = 1"), "doc_id", "semi"
    )
    words = (
        high_quality_docs.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text.split(" ")
    )
    rng = random.Random(0)
    clean_text, text_to_corrupt, text_to_contaminate = (
        " ".join(rng.sample(words, len(words))) for _ in range(3)
    )
    injected_cases = {
        "kept": (-9, clean_text),
        "quality": (-8, text_to_corrupt.replace(" ", "$$$ ")),
        "language": (
            -7,
            text_to_corrupt.translate({ord("a") + n: ord("а") + n for n in range(26)}),
        ),
        "near_duplicates": (-6, clean_text + " and one more thing"),
        "decontamination": (
            -5,
            f"{text_to_contaminate} {tables['benchmark'].first().text}",
        ),
    }
    ids, texts = map(list, zip(*injected_cases.values()))
    tables["documents"] = tables["documents"].unionByName(
        create_documents_df(spark, texts, ids), True
    )
    data_dir = write_corpus_tables(spark, tmp_path / "given", **tables)
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    before = set(collect_sorted_rows(tables["documents"]))
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = set(
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "stages" / name)))
        )
        assert after < before and len(after) >= 0.8 * len(before)
        assert [row[0] for row in before - after if row[0] < 0] == [
            injected_cases[name][0]
        ]
        before = after
    tokenized = collect_sorted_rows(result.filter(F.size("token_ids") > 0), "doc_id")
    assert (-9,) in tokenized and tokenized == sorted(row[:1] for row in before)


@pytest.mark.slow
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, sample_dir, stage
):
    empty_docs = read_corpus_table(spark, sample_dir, "documents").limit(0)
    edge_case_docs = empty_docs.unionByName(
        create_documents_df(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2), True
    )
    docs = with_extra_columns(
        edge_case_docs, "score language kept contaminated row text_hash token_ids"
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, sample_dir)
    if stage == "tokenization":
        assert [count for (count,) in collect_sorted_rows(result, "n_tokens")][:10] == [
            0
        ] * 8 + [1] * 2
        return
    assert result.columns == docs.columns
    output_rows = collect_sorted_rows(result)
    assert set(output_rows) <= set(collect_sorted_rows(docs))
    blank_count = sum(not (row[1] or "").strip() for row in output_rows)
    if stage == "near_duplicates":
        assert (blank_count, len(output_rows)) == (8, 12)
    else:
        assert len(output_rows) == 2 * len(set(output_rows))
        assert (
            blank_count
            in {"quality": (0, 8), "language": (0,), "decontamination": (8,)}[stage]
        )


@pytest.mark.slow
def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(spark, tmp_path)).collect() == []
    )
