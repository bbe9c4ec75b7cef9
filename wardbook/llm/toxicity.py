"""Score text toxicity with ordinal regression on term counts.

A text's terms are its words plus the stems of the longer ones, so that inflected and elongated
forms also match: "idiots" yields "idiots" and "idiot-".
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.support.arrays import (
    list_array,
    list_parts,
    offsets_from_sizes,
    parent_indices,
    struct_array,
    segment_sums,
    value_counts,
)
from wardbook.llm.support.columns import with_struct_fields
from wardbook.llm.support.ordinal_lasso import SparseMatrix, fit_ordinal_lasso
from wardbook.llm.support.samples import sample_labelled_texts
from wardbook.llm.support.words import alphanumeric_words
from wardbook.llm.support.workers import map_texts
from wardbook.operators.pinning import pin_as_table

_STEM_LETTERS = 5
_MAX_TERM_BYTES = 64
_MIN_EXAMPLES_PER_TERM = 5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal logistic model: P(grade > grades[k]) = sigmoid(evidence - thresholds[k]).

    A text's evidence is the sum over its terms of weight * log2(1 + occurrences). Weights are
    non-negative, so padding a toxic passage with harmless text cannot lower its score.
    """

    grades: Sequence[int]
    thresholds: Sequence[float]
    weights: Mapping[str, float]

    def evidence(self, spark: SparkSession, text_col: str) -> Column:
        vocabulary = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        def score_batch(texts: pa.Array) -> pa.Array:
            offsets, term_ids, values = _entries(_term_counts(vocabulary, texts))
            return pa.array(segment_sums(weights[term_ids] * values, offsets))

        return map_texts(spark, score_batch, text_col, "double")


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    split_top_grade: int = 1,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 0.005,
) -> SeverityModel:
    """Fit a model to the integer grades in `labels`, where 0 is harmless and higher is more toxic.

    Training uses at most `max_examples` documents, sampled by `sample_labelled_texts` and then
    deduplicated. The features are counts of the `max_terms` terms most associated with high grades.
    `penalty` is the L1 penalty, and is scaled by the square root of the number of examples.

    To refine binary labels, `split_top_grade` splits the highest grade into that many grades by
    evidence quantile from an initial fit, then refits. If all examples share one grade, the model
    always predicts it; with no examples, it predicts 0.
    """
    sample = sample_labelled_texts(docs, labels, label_col, max_examples)
    deduplicated = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    examples = pin_as_table(deduplicated, mean=F.avg("label"))
    vocabulary = _select_top_terms(
        examples.rows, examples.metrics["mean"] or 0.0, max_terms
    )
    features, grades = _training_matrix(examples.rows, vocabulary)
    if len(np.unique(grades)) < 2:
        return SeverityModel(grades[:1].tolist() or [0], [], {})

    def fit() -> tuple[np.ndarray, np.ndarray]:
        ranks = np.searchsorted(np.unique(grades), grades)
        return fit_ordinal_lasso(
            features, ranks, penalty * math.sqrt(len(ranks)), lowest_weight=0
        )

    thresholds, weights = fit()
    if split_top_grade > 1:
        is_top_grade = grades == grades.max()
        evidence = features.times(weights)[is_top_grade]
        quantiles = np.quantile(
            evidence, np.arange(1, split_top_grade) / split_top_grade
        )
        grades[is_top_grade] += np.searchsorted(quantiles, evidence)
        thresholds, weights = fit()
    nonzero_weights = {
        term: weight for term, weight in zip(vocabulary, weights.tolist()) if weight
    }
    return SeverityModel(
        np.unique(grades).tolist(), thresholds.tolist(), nonzero_weights
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    text_col: str = "text",
    min_probability: float = 0.3,
) -> DataFrame:
    """Add `evidence` and the derived scores for each full text, in one pass without a shuffle.

    `toxic_probability` is P(grade > 0), and `expected_severity` is the expected grade.
    `severity` is the highest grade reached with at least `min_probability`, and `toxic` is whether
    it exceeds 0. The default threshold treats false negatives as costlier than false positives.

    Rows are scored independently, including duplicates. Null or empty text has zero evidence.
    Existing columns with the same names are overwritten.
    """
    evidence = F.struct(model.evidence(docs.sparkSession, text_col).alias("evidence"))
    lowest = model.grades[0]
    expected = F.lit(float(lowest))
    severity = F.lit(lowest)
    p_toxic = F.lit(float(lowest > 0))
    for (prev_grade, grade), threshold in zip(pairwise(model.grades), model.thresholds):
        p_at_least = 1 / (1 + F.exp(threshold - F.col("evidence")))
        expected += (grade - prev_grade) * p_at_least
        severity = F.when(p_at_least >= min_probability, grade).otherwise(severity)
        if prev_grade <= 0 < grade:
            p_toxic = p_at_least
    return with_struct_fields(docs, evidence).withColumns(
        {
            "toxic_probability": p_toxic,
            "expected_severity": expected,
            "severity": severity,
            "toxic": severity > 0,
        }
    )


def _select_top_terms(examples: DataFrame, mean_grade: float, limit: int) -> list[str]:
    """Return the frequent terms whose mean grade is the most standard errors above `mean_grade`."""

    def extract_term_lists(texts: pa.Array) -> pa.Array:
        offsets, term_ids, terms = _extract_terms(texts)
        return list_array(offsets, terms.take(term_ids))

    terms = F.array_distinct(
        map_texts(examples.sparkSession, extract_term_lists, "text", "array<string>")
    )
    lift = (F.avg("label") - mean_grade) * F.sqrt(F.count("*"))
    ranked = (
        examples.select(F.explode(terms).alias("term"), "label")
        .filter(F.octet_length("term") <= _MAX_TERM_BYTES)
        .groupBy("term")
        .agg(lift.alias("lift"), F.count("*").alias("examples"))
        .filter(f"lift > 0 AND examples >= {_MIN_EXAMPLES_PER_TERM}")
        .orderBy(F.desc("lift"), "term")
    )
    return [row.term for row in ranked.limit(limit).collect()]


def _training_matrix(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[SparseMatrix, np.ndarray]:
    count_terms = partial(_term_counts, pa.array(vocabulary, pa.string()))
    features = map_texts(
        examples.sparkSession, count_terms, "text", "array<struct<term:int,count:int>>"
    )
    table = examples.select("doc_id", "label", features.alias("features")).toArrow()
    table = table.sort_by("doc_id")
    offsets, term_ids, values = _entries(table["features"].combine_chunks())
    matrix = SparseMatrix(
        (len(table), len(vocabulary)), parent_indices(offsets), term_ids, values
    )
    return matrix, table["label"].to_numpy().astype(np.int64)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return dictionary-encoded terms as (per-text offsets, term ids, term dictionary)."""
    words = alphanumeric_words(texts)
    encoded = words.as_binary().dictionary_encode()
    distinct_words = encoded.dictionary.view(pa.string())
    word_ids = encoded.indices.to_numpy()
    prefixes = pc.utf8_slice_codeunits(distinct_words, 0, _STEM_LETTERS)
    stems = pc.binary_join_element_wise(prefixes, "-", "")
    has_stem = (pc.utf8_length(distinct_words).to_numpy() > _STEM_LETTERS)[word_ids]
    term_offsets = offsets_from_sizes(1 + has_stem)
    term_ids = np.repeat(word_ids, 1 + has_stem)
    term_ids[term_offsets[:-1][has_stem]] += len(distinct_words)
    return (
        term_offsets[words.offsets],
        term_ids,
        pa.concat_arrays([distinct_words, stems]),
    )


def _term_counts(vocabulary: pa.StringArray, texts: pa.Array) -> pa.ListArray:
    """Return the (vocabulary index, count) of each in-vocabulary term, per text."""
    offsets, term_ids, terms = _extract_terms(texts)
    vocab_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
    keys, counts = value_counts(
        (parent_indices(offsets) << 32 | vocab_ids)[vocab_ids >= 0]
    )
    entries = struct_array(term=keys.astype(np.int32), count=counts.astype(np.int32))
    return list_array(np.searchsorted(keys >> 32, np.arange(len(texts) + 1)), entries)


def _entries(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, entries = list_parts(features)
    term_ids, counts = (field.to_numpy() for field in entries.flatten())
    return offsets, term_ids, np.log2(1.0 + counts)
