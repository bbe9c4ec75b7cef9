"""Check that approximate aggregates and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.made_up import collect_sorted_rows
from wardbook.analytics.estimates import hospital_counts, hospital_sketches
from wardbook.functions.text import fold_literal
from wardbook.queries import analytics, quality
from wardbook.sources.tables import read_table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_charges_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    stays = read_table(spark, data_dir, "discharges").filter(
        "total_charges IS NOT NULL"
    )
    for amount, facility_id in collect_sorted_rows(stays, "total_charges facility_id"):
        groups[False, facility_id].append(amount)
        groups[True, None].append(amount)
    result = analytics.approx_charge_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for is_overall, facility_id, count, *estimates in result:
        amounts = groups[is_overall, facility_id]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_yearly_and_overall_hospital_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    stays = read_table(spark, data_dir, "discharges").dropna(
        subset=["facility_id", "admission_date"]
    )
    for diagnosis, admission_date, facility_id in collect_sorted_rows(
        stays, "primary_diagnosis admission_date facility_id"
    ):
        for year in (admission_date.year, None):
            groups[diagnosis and fold_literal(diagnosis), year].append(
                (diagnosis, facility_id)
            )
    result = analytics.approx_hospital_counts(spark, data_dir).collect()
    assert len(result) == len(groups)
    for diagnosis, year, admissions, estimate in result:
        group_rows = groups[diagnosis and fold_literal(diagnosis), year]
        exact_count = len({facility_id for _, facility_id in group_rows})
        assert (diagnosis, admissions) == (group_rows[0][0], len(group_rows))
        assert estimate >= 1 and abs(estimate - exact_count) <= 0.05 * exact_count + 1


def test_hospital_counts_are_within_tolerance_at_high_cardinality(spark):
    stays = spark.range(140_000).selectExpr(
        "'Flu' AS primary_diagnosis",
        "id % 100000 AS facility_id",
        "make_date(2020 + int(id DIV 70000), 1, 1) AS admission_date",
    )
    counts = hospital_counts(hospital_sketches(stays))
    estimates = dict(collect_sorted_rows(counts, "admission_year hospital_count"))
    exact_counts = {2020: 70_000, 2021: 70_000, None: 100_000}
    assert estimates != exact_counts and estimates == pytest.approx(
        exact_counts, rel=0.05
    )


def test_audit_sample_is_uniform_and_weights_sum_to_row_count(spark, data_dir):
    strata = defaultdict(list)
    stays = read_table(spark, data_dir, "discharges")
    for discharge_id, facility_id in collect_sorted_rows(
        stays, "discharge_id facility_id"
    ):
        strata[facility_id].append(discharge_id)
    sample = quality.stratified_audit_sample(spark, data_dir).collect()
    assert len({row.discharge_id for row in sample}) == len(sample)
    assert len(sample) == sum(math.ceil(len(ids) / 50) for ids in strata.values())
    assert sum(row.sample_weight for row in sample) == pytest.approx(stays.count())
    relative_ranks = [
        (strata[row.facility_id].index(row.discharge_id) + 0.5) / row.facility_stays
        for row in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(relative_ranks)
    )
