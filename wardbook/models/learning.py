"""Shared feature engineering and regression utilities for the models.

Each model takes a single DataFrame in which `label` is null for held-out rows. Null labels are
excluded from training, so held-out outcomes cannot leak into predictions.

Training rows with identical features are aggregated into one weighted row. Features are rounded or
categorical, so the table scanned by each iteration soon stops growing with the input. Fitted models
score the unrounded features as SQL expressions, which keeps scoring within whole-stage codegen.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column, alias_columns
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.literals import literal_table
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, checkpoint, pin
from wardbook.operators.projection import computed_once

logger = logging.getLogger(__name__)

_TOTALS = ("sum", "count")


@dataclass(frozen=True)
class Feature:
    """A numeric feature, or a categorical one indexed from 1 to `levels`. Nulls become 0."""

    value: Column
    levels: int = 0
    step: float | None = None


def number(value: ColumnOrName, step: float) -> Feature:
    """Create a numeric feature that is rounded to multiples of `step` for training."""
    return Feature(as_column(value), step=step)


def soft_clip(value: Column, limit: float) -> Column:
    """Smoothly clip a value to +/- `limit` with tanh, leaving small values almost unchanged.

    This bounds an outlier's influence on both the fit and its own prediction.
    """
    return limit * F.tanh(value / limit)


def categorical_feature(value: ColumnOrName, categories: Sequence[object]) -> Feature:
    return Feature(
        F.array_position(F.lit(list(categories)), as_column(value)), len(categories)
    )


def binned_feature(value: ColumnOrName, bounds: Sequence[float]) -> Feature:
    """Create a categorical feature by binning `value` at the given bounds."""
    value = as_column(value)
    return Feature(
        sum(((value >= bound).cast("int") for bound in bounds), 1), len(bounds) + 1
    )


def with_group_means(
    rows: DataFrame,
    targets: Sequence[str],
    keys_from: DataFrame | None = None,
    **smoothing: float,
) -> DataFrame:
    """Add a leave-one-out target encoding, `<key>_<target>`, for each key and target.

    A key of any cardinality is encoded as the target's mean over the other training rows with that
    key. Pass keys as key=smoothing, where smoothing is the weight of the global mean, in rows.
    Unseen keys get the global mean. Excluding each row from its own mean prevents overfitting on
    rare keys. See `lookup` for `keys_from`.
    """
    keys_from = rows if keys_from is None else keys_from
    train_df = rows.dropna("all", subset=list(targets))
    totals = {
        f"_{agg}_{name}": F.expr(f"{agg}({name})")
        for name in targets
        for agg in _TOTALS
    }
    grand_totals = {name: F.sum(name) for name in totals}
    actions = {
        key: partial(
            pin, train_df.groupBy(key).agg(*alias_columns(**totals)), **grand_totals
        )
        for key in smoothing
    }
    for key, group_stats in run_concurrently(rows.sparkSession, actions).items():
        means = {
            f"{key}_{name}": _leave_one_out_mean(name, group_stats, smoothing[key])
            for name in targets
        }
        joined_df = lookup(
            rows, group_stats, key, match_nulls=True, keys_from=keys_from
        )
        rows = joined_df.withColumns(means).drop(*totals)
    return rows


def with_prediction(rows: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Fit a linear regression on `label` and add its `prediction`, or 0 if no row is labelled."""
    rows, feature_cols = _with_features(rows, features)
    grouped = _training_rows(rows, features).groupBy(*feature_cols)
    train_data = pin(
        grouped.agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    if not train_data.count:
        return rows.withColumn("prediction", F.lit(0.0)).drop(*feature_cols)
    estimator = LinearRegression(solver="normal", weightCol="weight", regParam=1e-3)
    model = estimator.fit(_with_feature_vector(train_data.rows, features))
    prediction = _linear_score(model.intercept, model.coefficients, features)
    return computed_once(rows, {"prediction": prediction}).drop(*feature_cols)


def with_class_probabilities(
    rows: DataFrame, features: Sequence[Feature], classes: int
) -> DataFrame:
    """Fit a logistic regression on the zero-based `label` and add per-class `probabilities`."""
    rows, feature_cols = _with_features(rows, features)
    # A low-weight pseudo-observation per class keeps the model defined if any or all are missing.
    prior_df = literal_table(
        rows.sparkSession,
        ["label", "weight"],
        [(label, 0.5) for label in range(classes)],
    )
    train_df = checkpoint(
        _training_rows(rows, features)
        .selectExpr("label", "1D AS weight", *feature_cols)
        .union(prior_df.selectExpr("*", *("0" for _ in feature_cols)))
        .groupBy("label", *feature_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, maxIter=100, tol=1e-3
    )
    model = estimator.fit(_with_feature_vector(train_df, features))
    warn_if_not_converged(
        "a logistic regression", model.summary.totalIterations, estimator.getMaxIter()
    )
    class_params = zip(model.interceptVector, model.coefficientMatrix.toArray())
    logits = {
        f"_class_{label}": _linear_score(*params, features)
        for label, params in enumerate(class_params)
    }
    exp_logits = {
        name: F.expr(f"exp({name} - greatest({', '.join(logits)}))") for name in logits
    }
    softmax = F.array(
        *(F.expr(f"{name} / ({' + '.join(exp_logits)})") for name in exp_logits)
    )
    scored_df = (
        computed_once(rows, logits)
        .withColumns(exp_logits)
        .withColumn("probabilities", softmax)
    )
    return scored_df.drop(*feature_cols, *logits)


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        logger.warning(
            "%s had not converged after %d iterations", model_name, max_iterations
        )


def _leave_one_out_mean(target: str, group_stats: Pinned, smoothing: float) -> Column:
    global_mean = (group_stats.metrics[f"_sum_{target}"] or 0) / (
        group_stats.metrics[f"_count_{target}"] or 1
    )
    total = F.expr(f"coalesce(_sum_{target}, 0) - coalesce({target}, 0)")
    count = F.expr(f"coalesce(_count_{target}, 0) - int({target} IS NOT NULL)")
    return (total + smoothing * global_mean) / (count + smoothing)


def _with_features(
    rows: DataFrame, features: Sequence[Feature]
) -> tuple[DataFrame, list[str]]:
    feature_exprs = {
        f"_feature_{index}": F.zeroifnull(
            feature.value.cast("int" if feature.levels else "double")
        )
        for index, feature in enumerate(features)
    }
    return rows.withColumns(feature_exprs), list(feature_exprs)


def _training_rows(rows: DataFrame, features: Sequence[Feature]) -> DataFrame:
    rounded_features = {
        f"_feature_{index}": F.rint(F.col(f"_feature_{index}") / feature.step)
        * feature.step
        for index, feature in enumerate(features)
        if feature.step
    }
    return rows.filter("label IS NOT NULL").withColumns(rounded_features)


def _with_feature_vector(train_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Assemble the `features` vector, one-hot encoding the categorical features."""
    input_exprs = {}
    for index, feature in enumerate(features):
        name = f"_feature_{index}"
        one_hot = {
            f"{name}_{n}": f"double({name} = {n})" for n in range(1, feature.levels + 1)
        }
        input_exprs.update(one_hot or {name: name})
    encoded_df = train_df.selectExpr(
        "label", "weight", *(f"{sql} AS {n}" for n, sql in input_exprs.items())
    )
    return VectorAssembler(inputCols=list(input_exprs), outputCol="features").transform(
        encoded_df
    )


def _linear_score(
    intercept: float, weights: Sequence[float], features: Sequence[Feature]
) -> Column:
    literals = (f"{float(weight)}D" for weight in weights)
    terms = [f"{float(intercept)}D"]
    for index, feature in enumerate(features):
        if feature.levels:
            level_weights = ", ".join(["0D", *islice(literals, feature.levels)])
            terms.append(f"array({level_weights})[_feature_{index}]")
        else:
            terms.append(f"{next(literals)} * _feature_{index}")
    return F.expr(" + ".join(terms))
