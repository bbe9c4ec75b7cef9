"""Tests on small synthetic datasets with hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.made_up import records, collect_sorted_rows, table
from wardbook.analytics import (
    charges,
    demographics,
    diagnoses,
    geography,
    population,
    trends,
)
from wardbook.analytics.filter_cube import filter_cube
from wardbook.dimensions.facilities import resolve_facility
from wardbook.dimensions.payers import build_payer_map
from wardbook.functions.text import fold_literal
from wardbook.quality import checks, health
from wardbook.sources.tables import read_tables


@pytest.fixture
def stays(spark):
    return lambda columns, *rows: table(spark, "discharges", records(columns, *rows))


@pytest.fixture
def places(spark):
    """Return (facilities, counties): 1 and 2 are in Alder, 3 in Birch, 4 in an unlisted county."""
    facilities = records(
        "facility_id facility_name county_code",
        (1, "St Mary", "A"),
        (2, "StMary", "A"),
        (3, "Old Mill", "B"),
        (4, "unknown facility", "Z"),
    )
    counties = records("county_code county_name", ("A", "Alder"), ("B", "Birch"))
    return table(spark, "facilities", facilities), table(spark, "counties", counties)


def test_payer_map_keeps_rules_and_maps_unmatched_labels_to_other(spark):
    labels = [" medicare", "MÉDICARE", "plan é", "Plan E ", " ", None]
    payer_map = build_payer_map(
        table(spark, "stg_discharges", records("payer_raw", *zip(labels)))
    )
    assert collect_sorted_rows(payer_map.filter("staging_rows > 0")) == [
        ("MEDICARE", "Medicare", True, 2),
        ("PLAN E", "Other", False, 2),
    ]
    assert payer_map.count() == 11 and (
        "HMO",
        "Commercial",
        True,
        0,
    ) in collect_sorted_rows(payer_map)


def test_resolve_facility_applies_match_tiers_in_order(spark, places):
    names = [" stmary ", "S t Mary", "OldMill", "Old-Mill", None]
    staging = table(spark, "stg_discharges", records("facility_name_raw", *zip(names)))
    resolved = resolve_facility(staging, places[0])
    assert collect_sorted_rows(
        resolved, "facility_name_raw facility_id match_tier"
    ) == [
        (None, 4, "fallback"),
        (" stmary ", 2, "name"),
        ("Old-Mill", 4, "fallback"),
        ("OldMill", 3, "no_spaces"),
        ("S t Mary", 1, "no_spaces"),
    ]


def test_check_columns_validates_nulls_and_length_in_code_points(stays):
    df = stays(
        "discharge_id facility_id gender", (1, None, "é" * 10), (2, 1, "Male       ")
    )
    assert collect_sorted_rows(
        checks.check_columns({"discharges": df}).filter("violations > 0")
    ) == [
        ("discharges", "facility_id", "not_null", 1),
        ("discharges", "gender", "max_length", 1),
    ]


def test_check_foreign_keys_reports_orphan_rows(spark, stays, places):
    tables = {
        "facilities": places[0],
        "counties": places[1],
        "payers": table(spark, "payers", [{"payer_code": "MEDICARE"}]),
        "discharges": stays(
            "discharge_id facility_id payer",
            (10, 9, "Medicare"),
            (11, None, "HMO"),
            (12, 1, None),
        ),
    }
    assert collect_sorted_rows(checks.check_foreign_keys(tables)) == [
        ("discharge_facility", 10, "9"),
        ("discharge_payer", 11, "HMO"),
        ("facility_county", 4, "Z"),
    ]


def test_health_checks_count_unknown_but_not_null_labels(spark, stays, places):
    df = stays(
        "facility_id gender race_ethnicity payer primary_diagnosis",
        (4, "unknown", "Unknown", None, None),
        (4, "Unknown", None, "ÚNKNOWN", ""),
        (None, None, "White", "Other", "Flu"),
    )
    staging = spark.range(5)
    counts = dict(collect_sorted_rows(health.row_counts(staging, df)))
    assert counts == {"fact_rows_loaded": 3, "staging_rows": 5}
    assert collect_sorted_rows(health.unknown_counts(df)) == [(2, 1, 1, 1)]
    assert collect_sorted_rows(health.facility_coverage(df, places[0])) == [(3, 1, 2)]
    assert collect_sorted_rows(health.facility_coverage(df.limit(0), places[0])) == [
        (0, None, None)
    ]
    report = health.health_report(staging, health.health_totals(df), places[0])
    assert [row.value for row in report.collect()] == [5, 3, 2, 1, 1, 1, 3, 1, 2]


def test_age_profile_demographic_splits_and_county_totals(stays, places):
    df = stays(
        "facility_id age gender total_charges",
        (1, 17, "Male", Decimal("10.00")),
        (2, -1, "MALE", Decimal("0.01")),
        (3, 18, "Female", None),
        (4, None, None, Decimal("5.00")),
    )
    assert collect_sorted_rows(demographics.age_group_profile(df)) == [
        (None, 1, 25.0, Decimal("5.00"), 5.0),
        ("0–17", 2, 50.0, Decimal("10.01"), 5.01),
        ("18–29", 1, 25.0, None, None),
    ]
    splits = demographics.demographic_splits(df).filter("dimension_name <> 'age_group'")
    assert collect_sorted_rows(splits) == [
        ("gender", None, 1, 25.0),
        ("gender", "Female", 1, 25.0),
        ("gender", "MALE", 2, 50.0),
        ("race_ethnicity", None, 4, 100.0),
    ]
    totals = geography.county_totals(df, *places)
    assert collect_sorted_rows(totals) == [
        ("Alder", 2, Decimal("10.01")),
        ("Birch", 1, None),
    ]


def test_cost_profile_excludes_rare_diagnoses_before_ranking(stays):
    df = stays(
        "primary_diagnosis total_charges length_of_stay",
        *[
            ("Stent", Decimal(90), 1),
            ("Stroke", Decimal(50), 9),
            ("Flu", Decimal(50), None),
        ]
        * 2,
        ("Rare", Decimal(999), 99),
    )
    assert collect_sorted_rows(
        diagnoses.diagnosis_cost_profile(df, min_admissions=2)
    ) == [
        ("Flu", 2, 50.0, None, 2, None),
        ("Stent", 2, 90.0, 1.0, 1, 2),
        ("Stroke", 2, 50.0, 9.0, 2, 1),
    ]


def test_bed_census_excludes_discharge_day(stays, places):
    days = [date(2022, 1, day) for day in range(1, 6)]
    df = stays(
        "facility_id admission_date discharge_date",
        (1, days[0], days[3]),
        (1, days[2], days[3]),
        (2, days[2], days[4]),
        (2, days[1], days[1]),
        (3, days[3], days[1]),
    )
    census = collect_sorted_rows(trends.daily_bed_census(df, *places, days[1], days[3]))
    expected_alder = [(1, 1, 1.0), (3, 2, 1.5), (1, 1, 1.0)]
    expected_birch = [(0, 0, None)] * 3
    assert [row[2:] for row in census] == expected_alder + expected_birch


def test_filter_cube_distinguishes_disabled_filter_from_null_value(stays, places):
    df = stays(
        "facility_id gender payer",
        (1, "Male", "HMO"),
        (4, None, "HMO"),
        (4, None, "PPO"),
    )
    cube = filter_cube(df, *places).filter("all_races AND view_name <> 'diagnosis'")
    assert collect_sorted_rows(
        cube, "view_name all_genders gender label admissions pct_of_selection"
    ) == [
        ("county", False, "Male", "Alder", 1, 100.0),
        ("county", True, None, "Alder", 1, 100.0),
        ("payer", False, None, "HMO", 1, 50.0),
        ("payer", False, None, "PPO", 1, 50.0),
        ("payer", False, "Male", "HMO", 1, 100.0),
        ("payer", True, None, "HMO", 2, 66.67),
        ("payer", True, None, "PPO", 1, 33.33),
    ]


def test_charge_concentration_splits_ties_across_band_boundary(stays):
    df = stays("total_charges", *zip(map(Decimal, (60, 10, 10, 10, 10, 0, -5))))
    assert collect_sorted_rows(charges.charge_concentration(df, bands=2)) == [
        (1, 2, 10, 60, 70, pytest.approx(70)),
        (2, 3, 10, 10, 30, pytest.approx(100)),
    ]


def test_admission_rates_are_age_adjusted_to_combined_population(spark, stays, places):
    strata = [
        ("A", "0–17", 100),
        ("A", "65+", 400),
        ("B", "0–17", 500),
        ("B", "65+", None),
    ]
    residents = records(
        "census_year county_code age_band residents", *((2022, *row) for row in strata)
    )
    day = date(2022, 3, 1)
    df = stays(
        "facility_id admission_date age", (1, day, 5), (2, day, 70), (2, day, None)
    )
    rates = population.county_admission_rates(
        df, places[0], table(spark, "county_population", residents)
    )
    assert collect_sorted_rows(rates) == [
        ("A", 2022, 500, 3, 600, pytest.approx(1_000 * 0.6 + 250 * 0.4)),
        ("B", 2022, 500, 0, 0, 0),
    ]


def test_check_consistency_reports_date_and_length_of_stay_violations(stays):
    loaded_at = datetime(2022, 1, 10, tzinfo=timezone.utc)
    df = stays(
        "discharge_id admission_date discharge_date length_of_stay created_at",
        (1, date(2022, 1, 1), date(2022, 1, 3), 3, loaded_at),
        (2, date(2022, 1, 3), date(2022, 1, 1), 2, loaded_at),
        (3, date(2022, 1, 9), date(2022, 1, 11), 4, loaded_at),
        (4, date(2012, 1, 9), None, None, loaded_at),
    )
    assert collect_sorted_rows(checks.check_consistency(df)) == [
        ("admitted_long_before_load", 4, 1, 4),
        ("dates_reversed", 3, 1, 2),
        ("discharged_after_load", 3, 1, 3),
        ("length_contradicts_dates", 2, 1, 3),
    ]


def test_hospital_concentration_reports_busiest_hospital_share(stays, places):
    df = stays("facility_id", *zip([1, 2, 2, 2, 3, 4]))
    assert collect_sorted_rows(geography.hospital_concentration(df, *places)) == [
        ("Alder", 4, 2, 2, 75.0, pytest.approx(1.6)),
        ("Birch", 1, 1, 3, 100.0, 1.0),
    ]


def test_release_applies_complementary_suppression(stays, places):
    counts = {
        (1, "Flu"): 40,
        (1, "Gout"): 30,
        (3, "Flu"): 3,
        (3, "Gout"): 50,
        (3, "Burn"): 20,
    }
    df = stays("facility_id primary_diagnosis", *Counter(counts).elements())
    assert collect_sorted_rows(geography.county_diagnoses_for_release(df, *places)) == [
        ("Alder", False, "Gout", 30),
        ("Alder", True, None, 40),
        ("Birch", False, "Gout", 50),
        ("Birch", True, None, 23),
    ]


def test_differencing_totals_and_released_counts_reveals_no_small_cells(
    spark, sample_dir
):
    df, *dimensions = read_tables(
        spark, sample_dir, "discharges", "facilities", "counties"
    )
    by_county = dict(
        collect_sorted_rows(
            geography.county_totals(df, *dimensions), "county_name admissions"
        )
    )
    ranking = collect_sorted_rows(
        diagnoses.diagnosis_ranking(df, None), "primary_diagnosis total_admissions"
    )
    by_diagnosis = {name and fold_literal(name): total for name, total in ranking}
    released = collect_sorted_rows(
        geography.county_diagnoses_for_release(df, *dimensions).filter("NOT is_pooled")
    )
    for county, _, name, admissions in released:
        by_county[county] -= admissions
        by_diagnosis[name and fold_literal(name)] -= admissions
    assert released
    for county, _, name, admissions in released:
        for count in (
            admissions,
            by_county[county],
            by_diagnosis[name and fold_literal(name)],
        ):
            assert count == 0 or count >= 11
