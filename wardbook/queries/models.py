"""Model queries. Predictive models train on data from before 2022 and score the remaining rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.models import (
    charge_lines,
    forecast,
    name_matcher,
    peer_groups,
    price_index,
    stay_predictions,
)
from wardbook.queries.trial import DISCHARGE_LOCATION_TABLES
from wardbook.sources.tables import read_table, read_tables

TRAIN_CUTOFF_DATE = date(2022, 1, 1)


def fit_facility_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price index for each hospital, controlling for its diagnosis mix."""
    return price_index.fit_price_index(_stays(spark, data_dir))


def fit_charges_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per diagnosis that splits charges into a base amount and a daily rate."""
    return charge_lines.fit_charges_per_day(_stays(spark, data_dir))


def predict_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total charges for post-cutoff stays and stays with missing charges."""
    return stay_predictions.predict_total_charges(
        _stays(spark, data_dir), TRAIN_CUTOFF_DATE
    )


def predict_long_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability, as of admission, that each stay lasts more than a week."""
    return stay_predictions.predict_long_stay(
        _stays(spark, data_dir), TRAIN_CUTOFF_DATE
    )


def impute_unknown_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely payer and its probability for post-cutoff and unknown-payer stays."""
    return stay_predictions.impute_payer(_stays(spark, data_dir), TRAIN_CUTOFF_DATE)


def group_peer_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups by patient age distribution."""
    return peer_groups.group_peer_facilities(_stays(spark, data_dir))


def forecast_county_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily admissions per county for Q4 2022."""
    return forecast.forecast_county_admissions(
        *read_tables(spark, data_dir, *DISCHARGE_LOCATION_TABLES),
        history_start=date(2020, 1, 1),
        first_day=date(2022, 10, 1),
        last_day=date(2022, 12, 31),
    )


def learn_facility_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for post-cutoff and unlabelled hospital name pairs."""
    pairs = read_table(spark, data_dir, "facility_name_pairs")
    return name_matcher.match_name_pairs(pairs, TRAIN_CUTOFF_DATE)


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "discharges")
