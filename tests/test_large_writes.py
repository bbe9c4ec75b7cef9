"""Check that writes shuffle only affected stays when the change set is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    DEFAULT_TIMESTAMP,
    NOW,
    records,
    collect_sorted_rows,
    table,
    create_test_warehouse,
)
from wardbook.dimensions.facilities import resolve_facility
from wardbook.operators.lookup import FrequentKeys
from wardbook.operators.pinning import BROADCAST_LIMIT_SETTING, pin
from wardbook.operators.sifting import sparse_lookup
from wardbook.plans import fact_upkeep
from wardbook.plans.fact_steps import VIOLATIONS_TABLE, UNMATCHED_TABLE
from wardbook.schemas import FACT_TABLE
from wardbook.staging import submissions
from wardbook.streaming.feed import read_parquet_stream
from wardbook.streaming.stays import start_loading

STAYS = records(
    "discharge_id source_row_id age", *((n, f"s{n}", 30) for n in range(1, 2_001))
)
# 100 existing stays, each resubmitted twice, plus 2,000 new stays.
RESUBMITTED_ROWS = records(
    "source_row_id age_raw",
    *((f"s{n}", age) for n in range(20, 2_001, 20) for age in ("40", "41")),
    *((f"s{n}", "50") for n in range(2_001, 4_001)),
)
# Synthetic hospitals, with no fallback facility.
HOSPITALS = records(
    "facility_id facility_name", *((2**40 + n, f"Ward {n}") for n in range(80))
)
MATCHES = [
    *((f"ward {n}", 2**40 + n, "name") for n in range(80)),
    *((f"Ward{n}", 2**40 + n, "no_spaces") for n in range(80)),
    *((name, None, "fallback") for name in (None, "", "Elsewhere")),
]
EXPECTED_MATCH_BY_SOURCE_ID = {
    f"s{n:03d}": match for n, match in enumerate(MATCHES * 2)
}
FACILITY_NAME_ROWS = records(
    "source_row_id facility_name_raw",
    *((key, name) for key, (name, _, _) in EXPECTED_MATCH_BY_SOURCE_ID.items()),
)


@pytest.fixture
def shuffled(settings, monkeypatch):
    """Record the input row count of each shuffle join or deduplication, skipping id-only inputs."""
    settings({BROADCAST_LIMIT_SETTING: "4000"})
    row_counts = []

    def spy_on(target, name):
        original = getattr(target, name)

        def wrapper(*args):
            if len(args[-1].columns) > 1:
                row_counts.append(args[-1].count())
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    spy_on(FrequentKeys, "with_one_salt")
    spy_on(FrequentKeys, "with_every_salt")
    spy_on(submissions, "combine_submissions")
    return row_counts


@pytest.mark.parametrize(
    "limit", ["0", "500", "4000"], ids=["no sieve", "crowded", "roomy"]
)
def test_sparse_lookup_matches_regular_join(spark, settings, limit):
    settings({BROADCAST_LIMIT_SETTING: limit})
    left = spark.range(3_000).selectExpr(
        "int(nullif(id % 1000, 7)) AS key", "id % 2 AS copy"
    )
    right = pin(
        spark.range(0, 1_400, 7).selectExpr("nullif(id, 0) AS key", "struct(id) AS new")
    )
    for how in ("left", "inner", "semi", "anti"):
        actual = sparse_lookup(left, right, "key", how)
        expected = left.join(right.rows, "key", how)
        assert sorted(map(str, actual.collect())) == sorted(
            map(str, expected.collect())
        )


def test_upsert_shuffles_full_rows_only_for_resubmitted_stays(
    spark, tmp_path, shuffled
):
    warehouse = create_test_warehouse(spark, tmp_path, discharges=STAYS)
    stays = fact_upkeep.upsert_by_source_id(
        warehouse, table(spark, "stg_discharges", RESUBMITTED_ROWS), NOW
    )
    outcomes = collect_sorted_rows(stays.groupBy("outcome", "age").count())
    assert outcomes == [
        ("inserted", 50, 2_000),
        ("untouched", 30, 1_900),
        ("updated", 41, 100),
    ]
    assert stays.select("discharge_id").distinct().count() == 4_000
    assert 100 <= max(shuffled) < 400


def test_large_upsert_reports_violations_only_for_written_stays(
    spark, tmp_path, shuffled
):
    # None of these stays has a facility, so they all violate a rule.
    warehouse = create_test_warehouse(spark, tmp_path, discharges=STAYS)
    fact_upkeep.upsert_by_source_id(
        warehouse, table(spark, "stg_discharges", RESUBMITTED_ROWS), NOW
    )
    violations = collect_sorted_rows(
        warehouse.read(VIOLATIONS_TABLE), "source_row_id failed_rules"
    )
    assert violations == sorted(
        {(row["source_row_id"], "facility_missing") for row in RESUBMITTED_ROWS}
    )
    assert 100 <= max(shuffled) < 400


@pytest.mark.parametrize("writer", ["upsert", "stream"])
def test_stays_are_not_shuffled_when_names_exceed_broadcast_limit(
    spark, tmp_path, shuffled, writer
):
    warehouse = create_test_warehouse(
        spark, tmp_path, discharges=[], facilities=HOSPITALS
    )
    staging = table(spark, "stg_discharges", FACILITY_NAME_ROWS)
    if writer == "upsert":
        fact_upkeep.upsert_by_source_id(warehouse, staging, NOW)
    else:
        staging.write.parquet(str(tmp_path / "feed"))
        start_loading(
            read_parquet_stream(spark, tmp_path / "feed"), warehouse
        ).awaitTermination()
    expected = [
        (key, facility_id)
        for key, (_, facility_id, _) in EXPECTED_MATCH_BY_SOURCE_ID.items()
    ]
    assert (
        collect_sorted_rows(warehouse.read(FACT_TABLE), "source_row_id facility_id")
        == expected
    )
    expected_violations = [
        (writer, key, "facility_missing")
        for key, facility_id in expected
        if facility_id is None
    ]
    violations = collect_sorted_rows(
        warehouse.read(VIOLATIONS_TABLE), "written_by source_row_id failed_rules"
    )
    assert violations == expected_violations
    assert not any(shuffled)


def assert_every_name_is_matched(spark):
    staging = table(spark, "stg_discharges", FACILITY_NAME_ROWS)
    resolved = resolve_facility(staging, table(spark, "facilities", HOSPITALS))
    assert resolved.dtypes == [
        *staging.dtypes,
        ("facility_id", "bigint"),
        ("match_tier", "string"),
    ]
    actual = collect_sorted_rows(
        resolved, "source_row_id facility_name_raw facility_id match_tier"
    )
    assert actual == [
        (key, *match) for key, match in EXPECTED_MATCH_BY_SOURCE_ID.items()
    ]


def test_shuffles_only_rows_whose_names_do_not_fit_in_broadcast(
    spark, settings, shuffled
):
    settings({BROADCAST_LIMIT_SETTING: "3000"})
    assert_every_name_is_matched(spark)
    assert 0 < max(shuffled) < len(FACILITY_NAME_ROWS) / 2


def test_resolves_facilities_despite_hash_collisions(spark, monkeypatch, shuffled):
    monkeypatch.setattr(
        "wardbook.operators.packing._hash", lambda key: F.xxhash64(F.length(key))
    )
    assert_every_name_is_matched(spark)


def test_corrections_shuffle_only_affected_stays(spark, tmp_path, shuffled):
    warehouse = create_test_warehouse(spark, tmp_path, discharges=STAYS)
    corrections = [(n, DEFAULT_TIMESTAMP, "Other") for n in range(20, 2_021, 20)]
    rows = records("discharge_id corrected_at payer", *corrections)
    stays = fact_upkeep.merge_corrections(
        warehouse, table(spark, "discharge_corrections", rows), NOW
    )
    outcomes = collect_sorted_rows(stays.groupBy("is_changed", "payer").count())
    assert outcomes == [(False, None, 1_900), (True, "Other", 100)]
    assert collect_sorted_rows(warehouse.read(UNMATCHED_TABLE), "discharge_id") == [
        (2_020,)
    ]
    assert 100 <= max(shuffled) < 400
