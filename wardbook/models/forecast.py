"""Forecast daily admissions per county."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.dimensions.facilities import with_county
from wardbook.functions.dates import explode_date_range
from wardbook.operators.pinning import checkpoint

_DAYS_PER_YEAR = 365.25
_SHARE_HALF_LIFE_DAYS = 180
_SHAPE_HALF_LIFE_DAYS = 365
_LEVEL_HALF_LIFE_DAYS = 28
_TREND_DAMPING_YEARS = 0.25
_ACTIVITY_WINDOW_DAYS = 14


def forecast_county_admissions(
    stays: DataFrame,
    facilities: DataFrame,
    counties: DataFrame,
    history_start: date,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return forecast and actual admissions per county and day, trained on days before `first_day`.

    Most counties are too small to estimate their own weekly or annual seasonality, so the forecast
    is top-down: predict the overall total, then allocate it by recency-weighted county share.
    """
    day = F.col("admission_date")
    counts = checkpoint(
        with_county(
            stays.filter(day.between(history_start, last_day)), facilities, counties
        )
        .groupBy("county_name", "admission_date")
        .agg(F.count("*").alias("actual_admissions"))
    )
    history = counts.filter(day < first_day)
    recency = _recency_weight(first_day, _SHARE_HALF_LIFE_DAYS)
    county_days = (
        history.groupBy("county_name")
        .agg(F.sum(F.col("actual_admissions") * recency).alias("weight"))
        .withColumn(
            "share", F.col("weight") / F.sum("weight").over(Window.partitionBy())
        )
        .withColumn("admission_date", explode_date_range(first_day, last_day))
    )
    totals = _forecast_totals(history, history_start, first_day, last_day)
    return (
        county_days.join(totals, "admission_date")
        .join(
            counts.filter(day >= first_day), ["county_name", "admission_date"], "left"
        )
        .selectExpr(
            "county_name",
            "admission_date",
            "coalesce(actual_admissions, 0) AS actual_admissions",
            "share * prediction AS forecast_admissions",
        )
    )


def _forecast_totals(
    history: DataFrame, history_start: date, first_day: date, last_day: date
) -> DataFrame:
    """Forecast daily totals with a Poisson regression, rescaled to the level of recent weeks.

    The features are weekday, annual seasonality and a damped trend. The ridge penalty shrinks
    effects that a short history can't identify, so the same model works for any history length.
    """
    one_row = history.sparkSession.range(0, 1, numPartitions=1)
    horizon = one_row.select(
        explode_date_range(first_day, last_day).alias("admission_date")
    )
    if history.isEmpty():
        return horizon.withColumn("prediction", F.lit(0.0))
    date_spine = one_row.select(
        explode_date_range(history_start, first_day - timedelta(days=1)), F.lit(0)
    )
    training_data = checkpoint(
        history.select("admission_date", "actual_admissions")
        .union(date_spine)
        .groupBy("admission_date")
        .agg(F.sum("actual_admissions").alias("label"))
        .withColumn(
            "weight",
            _recency_weight(first_day, _SHAPE_HALF_LIFE_DAYS) * _activity_weight(),
        )
    ).withColumn("features", _calendar_features(first_day))
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=0.02, tol=1e-3
    )
    model = estimator.fit(training_data)
    recency = _recency_weight(first_day, _LEVEL_HALF_LIFE_DAYS)
    actual, fitted = (F.sum(recency * F.col(name)) for name in ("label", "prediction"))
    level = model.transform(training_data).agg(actual / fitted).scalar()
    forecast = model.transform(
        horizon.withColumn("features", _calendar_features(first_day))
    )
    return forecast.select(
        "admission_date", (level * F.col("prediction")).alias("prediction")
    )


def _calendar_features(first_day: date) -> Column:
    years = F.datediff("admission_date", F.lit(first_day)) / _DAYS_PER_YEAR
    damped_years = -_TREND_DAMPING_YEARS * F.expm1(-years / _TREND_DAMPING_YEARS)
    angles = [years * (2 * math.pi * harmonic) for harmonic in (1, 2)]
    # One week of data identifies weekday effects, so scale them up to minimise their shrinkage.
    weekdays = [
        F.expr(f"10 * double(weekday(admission_date) = {day})") for day in range(7)
    ]
    trend = F.when(years > 0, damped_years).otherwise(years)
    return array_to_vector(
        F.array(*weekdays, trend, *map(F.sin, angles), *map(F.cos, angles))
    )


def _activity_weight() -> Column:
    """Return a weight near 1 for days with admissions shortly before and after, near 0 in gaps.

    Gaps lower the level but carry no information about seasonality. Assumes one row per day.
    """
    by_date = Window.orderBy("admission_date")
    frames = (
        by_date.rowsBetween(-_ACTIVITY_WINDOW_DAYS, 0),
        by_date.rowsBetween(0, _ACTIVITY_WINDOW_DAYS),
    )
    min_rolling_avg = F.least(*(F.avg("label").over(frame) for frame in frames))
    return (
        F.tanh(4 * min_rolling_avg / F.avg("label").over(Window.partitionBy())) + 1e-6
    )


def _recency_weight(first_day: date, half_life_days: int) -> Column:
    return F.pow(0.5, F.datediff(F.lit(first_day), "admission_date") / half_life_days)
