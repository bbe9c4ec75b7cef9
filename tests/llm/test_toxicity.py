"""Tests for toxicity severity grading. Nonsense words stand in for real insults."""

import random

import numpy as np
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    frame,
    generate_text,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.tables import read_corpus_table
from wardbook.llm.toxicity import SeverityModel, fit_severity_model, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = {0: "", 1: "gribz", 2: "“VOXK”", 5: "gribz, voxk and qwug!"}


def test_learns_ordinal_grades_and_is_robust_to_padding(spark):
    rng = random.Random(0)
    grades = rng.choices(list(INSULTS), k=400)
    texts = [
        f"{generate_text(rng, 20)} {INSULTS[grade]} {generate_text(rng, 20)}"
        for grade in grades
    ]
    labels = frame(spark, LABELS_SCHEMA, list(enumerate(grades[:300])))
    model = fit_severity_model(create_documents_df(spark, texts), labels)
    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)

    held_out_docs = create_documents_df(
        spark, [*texts[300:], f"{generate_text(rng, 50_000)} gribz"]
    )
    scored = collect_sorted_rows(
        score_toxicity(held_out_docs, model), "doc_id severity expected_severity"
    )
    assert [row[1] for row in scored] == [*grades[300:], 1]
    assert [row[2] for row in scored] == pytest.approx([*grades[300:], 1], abs=0.1)


def test_scores_match_hand_computed_values_including_edge_cases(spark):
    model = SeverityModel([0, 1, 3], [np.log(3), 3 * np.log(3)], {"gribz": np.log(3)})
    texts = ["Gribz gribz; gribz", "Gribz gribz; gribz", *EDGE_CASE_TEXTS]
    docs = with_extra_columns(
        create_documents_df(spark, texts, [None] * 10), "evidence toxic word"
    )
    columns = ["toxic", "severity", "toxic_probability", "expected_severity", "word"]
    scored = score_toxicity(docs, model).select(*columns).collect()
    assert scored[:2] == [pytest.approx((True, 1, 3 / 4, 3 / 4 + 2 / 4, "mine"))] * 2
    assert scored[2:] == [pytest.approx((False, 0, 1 / 4, 1 / 4 + 2 / 28, "mine"))] * 8


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(0, 2), (1, 2), (2, None)], 2)]
)
def test_severity_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = create_documents_df(spark, ["one", None, "three"])
    model = fit_severity_model(
        docs, frame(spark, LABELS_SCHEMA, labels), split_top_grade=3
    )
    assert (
        collect_sorted_rows(score_toxicity(docs, model), "severity toxic")
        == [(grade, grade > 0)] * 3
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_sample_dir):
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_severity_model(docs, labels.filter("doc_id % 4 > 0"), split_top_grade=3)
    held_out_labels = labels.filter("doc_id % 4 = 0").withColumnRenamed(
        "toxic", "truth"
    )
    scored = score_toxicity(docs.join(held_out_labels, "doc_id"), model)
    is_toxic, is_prose, is_flagged = np.array(
        collect_sorted_rows(scored, "truth quality toxic"), bool
    ).T
    assert model.grades == [0, 1, 2, 3]
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    assert (
        is_flagged[is_toxic & is_prose].mean() >= 0.95
        and is_flagged[is_toxic].mean() >= 0.9
    )
    assert is_flagged[~is_toxic].mean() <= 0.005
