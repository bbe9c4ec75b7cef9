"""Tests for language identification, using two synthetic languages that differ only in alphabet."""

import random

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, frame, generate_text, with_extra_columns
from tests.made_up import collect_sorted_rows
from wardbook.llm.language.fusion import identify_languages
from wardbook.llm.language.pages import (
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from wardbook.llm.language.text_model import fit_text_model
from wardbook.llm.queries import identified_languages
from wardbook.llm.tables import read_corpus_table

LETTERS = {"de": "aeikzw", "fr": "aeiqux"}
PAGES_SCHEMA = "case string, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 5_000, LETTERS[tag[:2].lower()]), tag)
        for tag in ("de", "DE-at", "fr")
    ]
    rows += [(None, "fr"), ("x", None)]
    return fit_text_model(frame(spark, "text string, lang string", rows))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    rng = random.Random(1)
    de, fr = (generate_text(rng, 50, letters) for letters in LETTERS.values())
    rows = [("crowd", de, "a.zeitung.com", "de")] * 60 + [
        ("crowd", fr, "a.journal.com", "fr")
    ] * 40
    cases = {
        "text against all else": (fr, "a.zeitung.de", "de", "fr"),
        "declaration": ("1", "new.org", "FR-ca", "fr"),
        "suffix": ("1", "new.fr", None, "fr"),
        "host": (None, "A.Journal.com.", "", "fr"),
        "sister host": ("", "b.journal.com", None, "fr"),
        "corpus": ("1", None, None, "de"),
        "unknown language": (
            generate_text(rng, 50, "бгджлп"),
            "a.zeitung.com",
            "de",
            "und",
        ),
    }
    pages = frame(
        spark, PAGES_SCHEMA, rows + [(name, *case[:3]) for name, case in cases.items()]
    )
    result = identify_languages(
        pages, model, ["case"], host="host", declared="declared"
    )
    predictions = dict(
        collect_sorted_rows(result.filter(result.case != "crowd"), "case language")
    )
    assert predictions == {name: case[3] for name, case in cases.items()}


def test_host_prior_is_leave_one_out_and_default_tag_is_downweighted(spark, model):
    rng = random.Random(1)
    de, fr = (generate_text(rng, 200, letters) for letters in LETTERS.values())
    rows = [("de", de, "x", "de")] * 100 + [("fr", fr, "x", "de")] * 300
    rows += [("silent", "", "x", None), ("tagged", "", "x", "de")]
    pages = frame(spark, PAGES_SCHEMA, rows)
    result = identify_languages(
        pages, model, ["case"], host="host", declared="declared"
    )
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(result, "case language confidence")
    }
    assert predictions["silent"] == ("fr", pytest.approx((300 + 10 / 3) / 410))
    assert predictions["tagged"] == ("fr", pytest.approx(0.74, abs=0.01))


def test_classifies_all_edge_case_rows(spark, model, without_broadcast):
    docs = frame(spark, "text string", list(zip(EDGE_CASE_TEXTS * 2)))
    docs = with_extra_columns(docs, "language host vote kept")
    result = identify_languages(docs, model, ["language", "vote", "kept"])
    assert result.columns[:3] == ["vote", "kept", "language"]
    predictions = collect_sorted_rows(result, "vote language confidence")
    assert len(predictions) == 16 and all(
        vote == "mine" and language in model.classes and 1 / 3 <= confidence <= 1
        for vote, language, confidence in predictions
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = frame(spark, "text string, lang string", [("some words", None)])
    result = identify_languages(docs, fit_text_model(docs), ["text"])
    assert collect_sorted_rows(result, "language confidence") == [("und", 1.0)]


def test_extracts_host_declared_language_and_visible_text(spark):
    pages = [
        (
            "https://me@Ex.org:80/a",
            "<HTML x=1 Lang='pt-BR'><script>a<b</script>c&amp;<!-- d -->e",
        ),
        (
            "ex.org/a b?http://other",
            '<html data-slang="x"><p lang="de">1 < 2<style>open',
        ),
        (None, None),
    ]
    columns = (
        extract_host("url"),
        extract_declared_language("html"),
        extract_visible_text("html"),
    )
    actual = frame(spark, "url string, html string", pages).select(*columns).collect()
    assert actual == [
        ("Ex.org", "pt-BR", "  c  e"),
        ("ex.org", "", "  1 < 2 "),
        (None, None, None),
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    text_model = fit_text_model(docs.filter("doc_id % 3 > 0"))
    result = identify_languages(
        docs.filter("doc_id % 3 = 0"), text_model, ["lang"], host="source"
    )
    assert (
        np.mean(
            [
                label == predicted
                for label, predicted in collect_sorted_rows(result, "lang language")
            ]
        )
        >= 0.98
    )


@pytest.mark.slow
def test_every_sample_document_and_page_gets_a_language(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages")
    url_languages = {
        page_id: url.split("/")[3]
        for page_id, url in collect_sorted_rows(pages, "page_id url")
    }
    predictions = collect_sorted_rows(
        identified_languages(spark, sample_dir), "page_id language"
    )
    assert (
        len(predictions)
        == len(url_languages)
        + read_corpus_table(spark, sample_dir, "documents").count()
    )
    assert (
        np.mean(
            [
                url_languages[page_id] == lang
                for page_id, lang in predictions
                if page_id is not None
            ]
        )
        >= 0.95
    )
