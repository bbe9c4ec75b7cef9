"""Validate the models against exact solutions and on held-out data."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.made_up import records, collect_sorted_rows, table
from wardbook.dimensions.facilities import with_county
from wardbook.functions.text import fold_literal
from wardbook.models.forecast import forecast_county_admissions
from wardbook.models.name_matcher import match_name_pairs
from wardbook.models.peer_groups import SHARE_COLUMNS
from wardbook.models.price_index import fit_price_index
from wardbook.models.stay_predictions import (
    impute_payer,
    predict_long_stay,
    predict_total_charges,
)
from wardbook.queries import models
from wardbook.queries.models import TRAIN_CUTOFF_DATE
from wardbook.sources.tables import read_table, read_tables

TRAINING_FILTER = "admission_date < DATE '2022-01-01'"


def exact_price_index(stays):
    """Fit the index by dense least squares. The minimum weighted-norm solution has zero means."""
    billed = stays.where("total_charges > 0").select(
        "facility_id", "primary_diagnosis", "total_charges"
    )
    billed_pdf = billed.dropna().toPandas()
    diagnosis = billed_pdf.primary_diagnosis.map(fold_literal)
    design = pd.get_dummies(billed_pdf.facility_id, dtype=float)
    log_charges = np.log(billed_pdf.total_charges.astype(float))
    scale = np.sqrt(design.sum())
    design, log_charges = (
        values - values.groupby(diagnosis).transform("mean")
        for values in (design, log_charges)
    )
    return np.exp(
        np.linalg.lstsq(design / scale, log_charges, rcond=1e-10)[0] / scale
    ).to_dict()


def assert_exact_price_index(stays):
    fitted = dict(
        collect_sorted_rows(fit_price_index(stays), "facility_id price_index")
    )
    assert fitted == pytest.approx(exact_price_index(stays), rel=0.001)


def test_price_index_on_sample_tables(spark, sample_dir):
    assert_exact_price_index(read_table(spark, sample_dir, "discharges"))


def test_price_index_on_sparse_chain_and_disconnected_components(spark):
    rng = random.Random(0)

    def generate_charge(facility_id):
        return Decimal(f"{rng.lognormvariate(7 + facility_id % 7 / 3, 0.2):.2f}")

    cells = [
        (facility_id, f"link {facility_id + offset}", 1)
        for facility_id in range(6)
        for offset in (0, 1)
    ]
    cells += [
        (0, "left", 300),
        (10, "LEFT", 300),
        (5, "right", 300),
        (11, "right", 300),
    ]
    cells += [
        (20, "apart", 5),
        (21, "apart", 1),
        (30, "alone", 2),
        (31, None, 1),
        (None, "left", 1),
    ]
    stays = [
        (facility_id, diagnosis, generate_charge(facility_id or 0))
        for facility_id, diagnosis, count in cells
        for _ in range(count)
    ]
    columns = "facility_id primary_diagnosis total_charges"
    assert_exact_price_index(table(spark, "discharges", records(columns, *stays)))


def test_predicted_charges_beat_mean_baseline(spark, sample_dir):
    stays = read_table(spark, sample_dir, "discharges")
    training = stays.where(f"{TRAINING_FILTER} AND total_charges > 0")
    result = models.predict_total_charges(spark, sample_dir).toPandas()
    assert len(result) == stays.count() - training.count()
    billed = result[result.total_charges.astype(float) > 0]
    log_charges = np.log(billed.total_charges.astype(float))
    baseline = training.agg(F.avg(F.log("total_charges"))).first()[0]
    error = np.linalg.norm(log_charges - np.log(billed.predicted_charges))
    assert error <= 0.6 * np.linalg.norm(log_charges - baseline)


def test_predicted_charges_vary_smoothly_with_length_of_stay_and_date(
    spark, sample_dir
):
    length_sweep = [(-days, date(2022, 6, 1), days) for days in range(100, 1_500)]
    date_sweep = [
        (-2_000 - day, date(2022, 1, 1) + timedelta(day), 3) for day in range(3_000)
    ]
    sweep_rows = records(
        "discharge_id admission_date length_of_stay", *length_sweep, *date_sweep
    )
    stays = read_table(spark, sample_dir, "discharges").union(
        table(spark, "discharges", sweep_rows)
    )
    predicted = predict_total_charges(stays, TRAIN_CUTOFF_DATE)
    charges = dict(collect_sorted_rows(predicted, "discharge_id predicted_charges"))
    for sweep in (length_sweep, date_sweep):
        assert abs(np.diff(np.log([charges[stay[0]] for stay in sweep]))).max() < 0.015


def test_long_stay_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, sample_dir
):
    labelled = models.predict_long_stay(spark, sample_dir).dropna().toPandas()
    is_long = labelled.is_long_stay
    probability = labelled.long_stay_probability
    auc = (probability.rank()[is_long].mean() - (is_long.sum() + 1) / 2) / (
        ~is_long
    ).sum()
    assert auc >= 0.72
    assert probability.mean() == pytest.approx(is_long.mean(), abs=0.04)


def test_imputed_payers_beat_majority_class_baseline(spark, sample_dir):
    labelled = models.impute_unknown_payer(spark, sample_dir).dropna().toPandas()
    accuracy = (labelled.predicted_payer == labelled.known_payer).mean()
    assert accuracy >= labelled.known_payer.value_counts(normalize=True).max() + 0.15
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.04)


@pytest.mark.parametrize(
    ("model", "outcome", "other_outcome", "column", "bounds"),
    [
        (
            predict_total_charges,
            "total_charges",
            "7",
            "predicted_charges",
            (1e-3, 2e10),
        ),
        (predict_long_stay, "length_of_stay", "30", "long_stay_probability", (0, 1)),
        (impute_payer, "payer", "'Commercial'", "confidence", (0.25, 1)),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, outcome, other_outcome, column, bounds
):
    stays = read_table(spark, awkward_dir, "discharges")
    altered = stays.withColumn(
        outcome, F.expr(f"if({TRAINING_FILTER}, {outcome}, {other_outcome})")
    )
    before, after = (
        dict(
            collect_sorted_rows(model(df, TRAIN_CUTOFF_DATE), f"discharge_id {column}")
        )
        for df in (stays, altered)
    )
    assert after == pytest.approx(before, rel=1e-6)
    untrained = [
        value
        for (value,) in collect_sorted_rows(model(stays, date(1800, 1, 1)), column)
    ]
    assert len(untrained) == stays.count()
    assert all(
        bounds[0] <= value <= bounds[1] for value in [*before.values(), *untrained]
    )


def test_peer_groups_are_compact_and_ordered_by_age(spark, sample_dir):
    result = models.group_peer_facilities(spark, sample_dir).toPandas()
    profiles = result[list(SHARE_COLUMNS)]
    assert result.stays.min() >= 20 and np.allclose(profiles.sum(axis=1), 1)
    centroids = profiles.groupby(result.peer_group).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (centroids @ np.arange(5)).is_monotonic_increasing
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.peer_group - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_distances.sum()
        <= 0.4 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_sample_dir):
    stays, *dimensions = read_tables(
        spark, large_sample_dir, "discharges", "facilities", "counties"
    )
    history_start = date(2020, 1, 1)
    forecast_start = date(2022, 10, 1)
    forecast_end = date(2022, 12, 31)
    history = stays.where(
        (F.col("admission_date") >= history_start)
        & (F.col("admission_date") < forecast_start)
    )
    result, history_only_result = (
        forecast_county_admissions(
            df, *dimensions, history_start, forecast_start, forecast_end
        )
        .orderBy("county_name", "admission_date")
        .toPandas()
        for df in (stays, history)
    )
    assert np.allclose(
        result.forecast_admissions, history_only_result.forecast_admissions
    )
    assert (result.groupby("county_name").size() == 92).all()

    metric_columns = ["actual_admissions", "forecast_admissions"]
    actual, forecast = (
        result.groupby("admission_date")[metric_columns].sum().to_numpy().T
    )
    baseline = (
        with_county(history, *dimensions).count()
        / (forecast_start - history_start).days
    )
    assert ((forecast - actual) ** 2).mean() <= 0.8 * ((baseline - actual) ** 2).mean()
    actual, forecast = result.groupby("county_name")[metric_columns].sum().to_numpy().T
    assert np.allclose(forecast[actual >= 500], actual[actual >= 500], rtol=0.25)


def quarter_totals(stays, dimensions, history_start):
    quarter = (date(2022, 10, 1), date(2022, 12, 31))
    daily_forecast = forecast_county_admissions(
        stays, *dimensions, history_start, *quarter
    )
    return daily_forecast.agg(
        F.sum("forecast_admissions"), F.sum("actual_admissions")
    ).first()


def test_forecast_varies_smoothly_with_history_length(spark, large_sample_dir):
    stays, *dimensions = read_tables(
        spark, large_sample_dir, "discharges", "facilities", "counties"
    )
    totals = {
        days: quarter_totals(stays, dimensions, date(2022, 10, 1) - timedelta(days))
        for days in (14, 90, 364, 365)
    }
    assert totals[364][0] == pytest.approx(totals[365][0], rel=0.005)
    assert all(
        forecast == pytest.approx(actual, rel=0.25)
        for forecast, actual in totals.values()
    )


@pytest.mark.parametrize("first_reports", ["2021-10-01", "2022-02-15"])
def test_forecast_is_robust_to_long_gap_in_history(
    spark, large_sample_dir, first_reports
):
    stays, *dimensions = read_tables(
        spark, large_sample_dir, "discharges", "facilities", "counties"
    )
    early_stay = (
        stays.where("admission_date = '2020-01-01'").orderBy("discharge_id").limit(1)
    )
    stays_with_gap = stays.where(F.col("admission_date") >= first_reports).union(
        early_stay
    )
    forecast, actual = quarter_totals(stays_with_gap, dimensions, date(2020, 1, 1))
    assert forecast == pytest.approx(actual, rel=0.25)


def test_sparse_tables_produce_finite_forecast_and_valid_peer_groups(
    spark, awkward_dir
):
    forecast = collect_sorted_rows(
        models.forecast_county_admissions(spark, awkward_dir), "forecast_admissions"
    )
    assert forecast and all(
        math.isfinite(value) and value >= 0 for (value,) in forecast
    )
    groups = collect_sorted_rows(
        models.group_peer_facilities(spark, awkward_dir), "peer_group"
    )
    assert groups and all(1 <= group <= 5 for (group,) in groups)


def test_name_matcher_is_accurate_symmetric_and_case_insensitive(spark, sample_dir):
    pairs = read_table(spark, sample_dir, "facility_name_pairs")
    result = match_name_pairs(pairs, TRAIN_CUTOFF_DATE)
    assert result.selectExpr("avg(int(is_match = same_hospital))").first()[0] >= 0.85
    swapped = pairs.withColumns(
        {"name_a": F.lower("name_b"), "name_b": F.translate("name_a", "e", "é")}
    )
    before, after = (
        dict(collect_sorted_rows(scored, "pair_id match_probability"))
        for scored in (result, match_name_pairs(swapped, TRAIN_CUTOFF_DATE))
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_held_out_labels_do_not_leak_into_name_matcher(spark, sample_dir):
    pairs = read_table(spark, sample_dir, "facility_name_pairs")
    is_training = F.col("reviewed_on") < TRAIN_CUTOFF_DATE
    flipped_label = F.when(is_training, F.col("same_hospital")).otherwise(
        ~F.col("same_hospital")
    )
    before, after = (
        dict(
            collect_sorted_rows(
                match_name_pairs(df, TRAIN_CUTOFF_DATE), "pair_id match_probability"
            )
        )
        for df in (pairs, pairs.withColumn("same_hospital", flipped_label))
    )
    assert after == pytest.approx(before, abs=1e-9)
