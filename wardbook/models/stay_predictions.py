"""Stay-level prediction models, trained on stays admitted before a cut-off date.

Each function returns only the stays excluded from training: those admitted on or after the
cut-off, those with no admission date and those with an unknown outcome.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold
from wardbook.models.learning import (
    Feature,
    binned_feature,
    categorical_feature,
    number,
    soft_clip,
    with_class_probabilities,
    with_group_means,
    with_prediction,
)
from wardbook.vocabulary import GENDER_RULES, RACE_RULES, STANDARD_PAYERS, UNKNOWN

KNOWN_PAYERS = tuple(payer for payer in STANDARD_PAYERS if payer != UNKNOWN)
_AGE_BOUNDS = (1, 18, 30, 45, 65, 80)
_DAYS_LIMIT = 365
_YEARS_LIMIT = 5
_CHARGES_RANGE = (0.01, 1e10)


def predict_total_charges(stays: DataFrame, train_before: date) -> DataFrame:
    """Predict typical charges per stay, for imputing missing charges and validating new ones.

    Log charges are regressed on diagnosis, length of stay, age and admission date. Each hospital's
    price level is then estimated as its mean residual. Lengths and dates can be implausible, so the
    shorter of the recorded and date-derived lengths is used, and the length and time features are
    soft-clipped.
    """
    lengths = (F.col("length_of_stay"), F.datediff("discharge_date", "admission_date"))
    days = F.least(*(F.when(length >= 0, length) for length in lengths))
    log_days = F.log1p(soft_clip(F.col("days"), _DAYS_LIMIT))
    is_training = (F.col("admission_date") < train_before) & (
        F.col("total_charges") > 0
    )
    encoded_df = (
        _with_diagnosis_key(stays)
        .withColumns(
            {"days": days, "label": F.when(is_training, F.log("total_charges"))}
        )
        .withColumn("log_days", F.when(is_training, log_days))
        .transform(with_group_means, ["label", "log_days"], diagnosis=1)
    )
    years_from_cutoff = F.datediff("admission_date", F.lit(train_before)) / 365
    features = [
        number("diagnosis_label", step=0.05),
        number(log_days - F.col("diagnosis_log_days"), step=0.1),
        number(soft_clip(years_from_cutoff, _YEARS_LIMIT), step=0.5),
        categorical_feature("days", [0, 1]),
        binned_feature("age", _AGE_BOUNDS),
    ]
    log_min, log_max = (F.lit(math.log(limit)) for limit in _CHARGES_RANGE)
    log_charges = F.least(
        F.greatest(F.expr("prediction + facility_id_excess"), log_min), log_max
    )
    return (
        with_prediction(encoded_df, features)
        .withColumn("excess", F.expr("label - prediction"))
        .transform(with_group_means, ["excess"], keys_from=stays, facility_id=3)
        .filter("label IS NULL")
        .select(
            "discharge_id",
            "total_charges",
            F.exp(log_charges).alias("predicted_charges"),
        )
    )


def predict_long_stay(
    stays: DataFrame, train_before: date, long_after: int = 7
) -> DataFrame:
    """Predict the probability that a stay exceeds `long_after` days from admission-time data."""
    length = F.col("length_of_stay")
    is_long = F.when(length >= 0, length > long_after)
    label = F.when(F.col("admission_date") < train_before, is_long.cast("int"))
    odds_sql = "({0} + 0.001) / (1.001 - {0})".format
    features = [
        number(F.log(F.expr(odds_sql("diagnosis_label"))), step=0.1),
        number(F.log(F.expr(odds_sql("facility_id_label"))), step=0.2),
        Feature(F.weekday("admission_date") >= 5),
        categorical_feature("payer", KNOWN_PAYERS),
        binned_feature("age", _AGE_BOUNDS),
    ]
    return (
        _with_diagnosis_key(stays)
        .withColumns({"is_long_stay": is_long, "label": label})
        .transform(with_group_means, ["label"], diagnosis=5, facility_id=50)
        .transform(with_class_probabilities, features, classes=2)
        .filter("label IS NULL")
        .selectExpr(
            "discharge_id", "is_long_stay", "probabilities[1] AS long_stay_probability"
        )
    )


def impute_payer(stays: DataFrame, train_before: date) -> DataFrame:
    """Return each stay's most likely payer, its probability and the recorded payer, if known.

    The model uses patient demographics and the hospital's payer mix as features.
    """
    payers = F.lit(list(KNOWN_PAYERS))
    known_payer = F.when(F.col("payer").isin(*KNOWN_PAYERS), F.col("payer"))
    label = F.when(
        F.col("admission_date") < train_before,
        F.array_position(payers, known_payer) - 1,
    )
    payer_flags = {
        f"is_{index}": F.expr(f"int(label = {index})")
        for index in range(len(KNOWN_PAYERS))
    }
    features = [
        *(
            number(F.expr(f"ln(facility_id_{flag} + 0.001)"), step=0.2)
            for flag in payer_flags
        ),
        binned_feature("age", _AGE_BOUNDS),
        categorical_feature("gender", [gender for gender, _ in GENDER_RULES]),
        categorical_feature("race_ethnicity", [race for race, _ in RACE_RULES]),
    ]
    confidence = F.array_max("probabilities")
    predicted_payer = F.element_at(
        payers, F.array_position("probabilities", confidence).cast("int")
    )
    prediction_cols = alias_columns(
        predicted_payer=predicted_payer, confidence=confidence
    )
    return (
        stays.withColumns({"known_payer": known_payer, "label": label})
        .withColumns(payer_flags)
        .transform(with_group_means, list(payer_flags), facility_id=30)
        .transform(with_class_probabilities, features, classes=len(KNOWN_PAYERS))
        .filter("label IS NULL")
        .select("discharge_id", "known_payer", *prediction_cols)
    )


def _with_diagnosis_key(stays: DataFrame) -> DataFrame:
    return stays.withColumn("diagnosis", fold("primary_diagnosis"))
