"""Tests for the quality rule ensemble on synthetic data and held-out sample documents."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    create_documents_df,
    frame,
    generate_text,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.quality.classifier import fit_quality_rules, score_quality
from wardbook.llm.quality.rules import fit_rule_ensemble
from wardbook.llm.quality.statistics import text_statistics
from wardbook.llm.queries import quality_scores
from wardbook.llm.tables import read_corpus_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    docs = create_documents_df(
        spark, ["", "Été go go go.\n$5 ##\n$5 ##\n", "go.", None]
    )
    empty_stats, text_stats, _, null_stats = (
        row[0] for row in docs.select(text_statistics(spark, "text")).collect()
    )
    assert set(empty_stats) == set(null_stats) == {0}
    assert text_stats.asDict() == pytest.approx(
        {
            "words": 8,
            "characters_per_word": 18 / 8,
            "words_per_line": 8 / 3,
            "letter_share": 9 / 18,
            "upper_case_share": 1 / 9,
            "digit_share": 2 / 18,
            "punctuation_share": 1 / 18,
            "symbol_share": 6 / 18,
            "short_word_share": 7 / 8,
            "letterless_word_share": 4 / 8,
            "stutter_share": 1 / 8,
            "top_word_share": 1 / 8,
            "repeated_word_share": 3 / 8,
            "repeated_phrase_share": 0,
            "repeated_line_share": 1 / 3,
            "punctuated_line_share": 1 / 3,
        }
    )


def test_sparse_rule_ensemble_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(3_000) for name in "abcdef"} for _ in range(2))
    train_targets, holdout_targets = (
        (split["a"] > 0.6) & (split["b"] <= 0.5) for split in (train, holdout)
    )
    noisy_labels = (train_targets ^ (rng.random(3_000) < 0.05)).astype(int)
    rules = fit_rule_ensemble(train, noisy_labels, trees=40, depth=3, penalty=0.2)

    low_penalty_rules = fit_rule_ensemble(
        train, noisy_labels, trees=40, depth=3, penalty=0.01
    )
    assert len(rules.weights) < len(low_penalty_rules.weights) / 2 and " AND " in str(
        rules
    )
    scored = spark.createDataFrame(pa.table(holdout)).select(
        rules.probability(F.struct(*holdout))
    )
    assert ((scored.toArrow()[0].to_numpy() > 0.5) == holdout_targets).mean() >= 0.99


def test_scores_edge_case_rows_and_preserves_extra_columns(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(41)]
    noisy_texts = [text.replace(" ", "$$$ ") for text in clean_texts[:21]]
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    )
    rules = fit_quality_rules(
        create_documents_df(spark, clean_texts[1:] + noisy_texts[1:]), labels
    )

    texts = [clean_texts[0], clean_texts[0], noisy_texts[0], *EDGE_CASE_TEXTS]
    docs = with_extra_columns(
        create_documents_df(spark, texts, [None] * 11), "Score statistics words label"
    )
    scored = score_quality(docs, rules)
    scores = [row.score for row in scored.select("score").collect()]
    assert scores[0] == scores[1] > 0.9 > 0.1 > scores[2] and scores[3] == scores[4]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scored.columns == [
        "doc_id",
        "text",
        "score",
        "words",
        "label",
        "a.`b",
        "statistics",
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(spark, ["one", "two two"])
    rules = fit_quality_rules(docs, frame(spark, LABELS_SCHEMA, labels))
    assert (
        collect_sorted_rows(score_quality(docs, rules), "score")
        == [(pytest.approx(score),)] * 2
    )
    assert score_quality(docs.limit(0), rules).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, tmp_path, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = collect_sorted_rows(quality_scores(spark, sample_dir))
    assert [row[1] for row in scores] == [
        crc32(str(row[0]).encode()) % 4 == 2 for row in scores
    ]
    labels_by_id = dict(collect_sorted_rows(labels, "doc_id quality"))
    is_correct = [
        row[3] == labels_by_id[row[0]]
        for row in scores
        if row[1] and row[0] in labels_by_id
    ]
    assert len(scores) == docs.count() and np.mean(is_correct) >= 0.97

    flipped_quality = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    flipped_tables = {
        "documents": docs.drop("lang"),
        "labels": labels.withColumn("quality", flipped_quality),
    }
    assert (
        collect_sorted_rows(
            quality_scores(
                spark, write_corpus_tables(spark, tmp_path, **flipped_tables)
            )
        )
        == scores
    )
