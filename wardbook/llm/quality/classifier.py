"""Fit and apply a document quality classifier for selecting training data."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.quality.rules import RuleEnsemble, fit_rule_ensemble
from wardbook.llm.quality.statistics import STATISTICS, text_statistics
from wardbook.llm.support.columns import with_struct_fields
from wardbook.llm.support.samples import sample_labelled_texts

# Minimum score for a document to be classified as good.
GOOD_SCORE_THRESHOLD = 0.7


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.01,
) -> RuleEnsemble:
    """Fit a rule ensemble on text statistics, treating a label above 0 as a good document.

    Trains on at most `max_examples` documents, drawn by `sample_labelled_texts`. `penalty` is the
    lasso penalty, scaled by the square root of the sample size; higher values select fewer rules.
    With no examples, every text scores 0.5. Print the result to inspect its rules.
    """
    examples = sample_labelled_texts(docs, labels, label, max_examples)
    with_statistics = with_struct_fields(
        examples, text_statistics(docs.sparkSession, "text")
    )
    table = with_statistics.drop("text").toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in STATISTICS}
    is_good = (table["label"].to_numpy() > 0).astype(np.int64)
    return fit_rule_ensemble(features, is_good, trees, depth, penalty)


def score_quality(
    docs: DataFrame, rules: RuleEnsemble, text: str = "text"
) -> DataFrame:
    """Add the `statistics` of each full text and its `score`, the probability that it is good.

    Runs in one pass without a shuffle. Rows are scored independently, including duplicates, and
    null text is treated as empty. Existing columns with the same names are replaced.
    """
    statistics = F.struct(text_statistics(docs.sparkSession, text).alias("statistics"))
    return with_struct_fields(docs, statistics).withColumn(
        "score", rules.probability(F.col("statistics"))
    )
