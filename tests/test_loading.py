"""Tests for loading raw rows, including recovery from a failure at each publish step."""

from dataclasses import asdict, replace
from decimal import Decimal

import pytest

from tests.comparing import assert_tables_equal, connect
from tests.made_up import (
    NOW,
    records,
    collect_sorted_rows,
    table,
    create_test_warehouse,
)
from wardbook.constraints import RULES, ConstraintViolation, Range
from wardbook.plans import load
from wardbook.plans.dashboard import read_extract
from wardbook.plans.refresh import full_refresh
from wardbook.quality.checks import check_unique_keys, count_violations
from wardbook.queries.catalog import load_sql_definition
from wardbook.queries.warehouse import load_batches_with_restart
from wardbook.sources.warehouse import Warehouse

# Batch 2 renames county 01 and assigns its old name to 02, which is rejected while the name is
# still in use. Upserting that batch's dimensions twice would incorrectly insert 02.
BATCHES = records(
    "batch_no county_code_raw county_name_raw facility_name_raw total_charges_raw",
    (1, "01", "Alder", "st mary", "$10"),
    (1, "01", "Alder", "st mary", "$10"),
    (2, "01", "Birch", "New Hope", "-5"),
    (2, "02", "Alder", "Riverside", "1"),
    (2, "03", "Cedar", "ST MARY", "7"),
    (2, None, None, " ", "2"),
)


class InjectedFailure(Exception):
    pass


def inject_failure_before_release(monkeypatch, release):
    """Make the job fail once, just before it publishes the given release."""
    original_publish = Warehouse.publish

    def publish_or_fail(warehouse, *args, **kwargs):
        if warehouse.release + 1 == release:
            monkeypatch.setattr(Warehouse, "publish", original_publish)
            raise InjectedFailure
        original_publish(warehouse, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "publish", publish_or_fail)


@pytest.mark.parametrize("release", [4, 5, 6])
def test_failed_load_resumes_without_duplicating_rows_or_reassigning_ids(
    spark, tmp_path, monkeypatch, release
):
    staging = table(spark, "stg_discharges", BATCHES)
    warehouse = create_test_warehouse(spark, tmp_path)
    inject_failure_before_release(monkeypatch, release)
    with pytest.raises(InjectedFailure):
        load.load_batches(warehouse, staging, NOW)
    restarted = Warehouse(spark, warehouse.root)
    load.load_batches(restarted, staging, NOW)

    assert collect_sorted_rows(load.summarise_loads(restarted)) == [
        ("1", "st mary", 2, Decimal(20), "01", "03", "Cedar"),
        ("2", "New Hope", 1, None, "01", "01", "Birch"),
        ("2", "Riverside", 1, Decimal(1), "UNK", "UNK", "Unknown"),
        ("2", "Unknown Facility", 1, Decimal(2), "UNK", "UNK", "Unknown"),
        ("2", "st mary", 1, Decimal(7), "03", "03", "Cedar"),
    ]
    assert restarted.read("discharges").count() == len(BATCHES)
    for name, columns in (
        ("discharges", "*"),
        ("facilities", "facility_id facility_name"),
    ):
        before, after = (
            set(collect_sorted_rows(snapshot.read(name), columns))
            for snapshot in (warehouse, restarted)
        )
        assert before and before <= after


def test_batch_load_matches_reference_sql_applied_sequentially(spark, awkward_dir):
    with connect(awkward_dir) as conn:
        conn.sql("CREATE TABLE all_batches AS FROM stg_discharges")
        new_stay_queries = []
        batches = conn.sql("SELECT DISTINCT batch_no FROM all_batches").fetchall()
        for (batch,) in sorted(batches):
            batch_query = f"FROM all_batches WHERE batch_no = {batch}"
            conn.sql(f"CREATE OR REPLACE VIEW stg_discharges AS {batch_query}")
            for name in ("upsert_counties", "upsert_facilities", "loaded_stays"):
                conn.sql(f"CREATE TABLE {name}_{batch} AS {load_sql_definition(name)}")
            for name in ("counties", "facilities"):
                conn.sql(f"CREATE OR REPLACE VIEW {name} AS FROM upsert_{name}_{batch}")
            new_stay_queries.append(
                f"SELECT {batch} AS batch_no, * FROM loaded_stays_{batch} WHERE is_new"
            )
        expected = conn.sql(f"""
            SELECT batch_no, stay.facility_name, count(*) AS stays,
                sum(total_charges)::DECIMAL(22, 2) AS total_charges,
                stay.county_code AS county_code_then, facilities.county_code, county_name
            FROM ({" UNION ALL ".join(new_stay_queries)}) AS stay
            JOIN facilities USING (facility_id)
            LEFT JOIN counties
                ON counties.county_code = facilities.county_code COLLATE NOACCENT.NOCASE
            GROUP BY ALL
            """).to_arrow_table()
    assert_tables_equal(
        load_batches_with_restart(spark, awkward_dir).toArrow(), expected
    )


def test_load_enforces_rules_stored_in_warehouse(spark, tmp_path, caplog):
    warehouse = create_test_warehouse(spark, tmp_path)
    adults_only = replace(
        RULES["discharges"], ranges=(Range("adults_only", "age", 18),)
    )
    warehouse.publish({}, {"discharges": {"rules": asdict(adults_only)}})
    underage_staging = table(spark, "stg_discharges", [{"age_raw": "5"}])
    with pytest.raises(ConstraintViolation, match="adults_only"):
        load.clean_and_load(warehouse, underage_staging, NOW)
    assert Warehouse(spark, warehouse.root).read("discharges").isEmpty()

    long_diagnosis_staging = table(
        spark, "stg_discharges", [{"age_raw": "50", "primary_diagnosis_raw": "x" * 300}]
    )
    load.clean_and_load(warehouse, long_diagnosis_staging, NOW)
    stays = warehouse.read("discharges")
    assert collect_sorted_rows(stays, "age_group primary_diagnosis") == [
        ("45–64", "x" * 300)
    ]
    assert stays.columns[5:7] == ["age", "age_group"]
    assert "primary_diagnosis_too_long" in caplog.text
    assert collect_sorted_rows(warehouse.read(load.BURDEN_TABLE)) == [
        ("Unknown", 1, 1, 1.0)
    ]


def test_load_preserves_custom_columns(spark, tmp_path):
    counties = records("county_code county_name", ("01", "Alder"))
    facilities = records("facility_id facility_name county_code", (1, "St Mary", "01"))
    stays = records("discharge_id facility_id age", (1, 1, -1))
    tables = {"counties": counties, "facilities": facilities, "discharges": stays}
    warehouse = create_test_warehouse(spark, tmp_path, **tables)
    tables_with_remark = {
        name: warehouse.read(name).selectExpr("*", "'kept' AS remark")
        for name in tables
    }
    warehouse.publish(warehouse.stage_all(**tables_with_remark))
    load.Load(warehouse, table(spark, "stg_discharges", BATCHES), NOW).run()
    for name in tables:
        assert collect_sorted_rows(warehouse.read(name), "remark")[-2:] == [
            (None,),
            ("kept",),
        ]


def test_strict_load_does_not_publish_invalid_dimensions(spark, tmp_path):
    orphan = records("facility_id facility_name county_code", (1, "Far Away", "99"))
    warehouse = create_test_warehouse(spark, tmp_path, facilities=orphan)
    staging = table(spark, "stg_discharges", BATCHES)
    with pytest.raises(ConstraintViolation, match="facility_county"):
        load.Load(warehouse, staging, NOW, audits_dimensions=True).run()
    assert Warehouse(spark, warehouse.root).release == 1


def test_detects_null_duplicate_and_orphaned_keys(spark):
    ids = [
        (1, 1),
        (1, 1),
        (1, 9),
        (65, None),
        (-64, 1),
        (-64, 1),
        (63, 1),
        (None, 1),
        (None, 1),
    ]
    stays = table(spark, "discharges", records("discharge_id facility_id", *ids))
    parent_tables = {"facilities": table(spark, "facilities", [{"facility_id": 1}])}
    violations = count_violations(stays, RULES["discharges"], parent_tables).filter(
        "violations > 0"
    )
    assert collect_sorted_rows(violations) == [
        ("discharge_facility", 1, True),
        ("discharge_id_missing", 2, True),
        ("discharge_id_repeated", 3, True),
        ("facility_id_missing", 1, True),
    ]
    duplicates = check_unique_keys({"discharges": stays})
    assert collect_sorted_rows(duplicates, "key_value copies") == [("-64", 2), ("1", 3)]


def test_rejects_rows_without_batch_number(spark, tmp_path):
    warehouse = create_test_warehouse(spark, tmp_path)
    staging = table(spark, "stg_discharges", [*BATCHES, {"batch_no": None}])
    for df in (staging, staging.drop("batch_no")):
        with pytest.raises(ConstraintViolation, match="batch_no"):
            load.load_batches(warehouse, df, NOW)
    assert Warehouse(spark, warehouse.root).release == 1


def test_failed_refresh_leaves_tables_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    staging = table(spark, "stg_discharges", BATCHES)
    warehouse = full_refresh(staging, tmp_path, NOW)
    burden = collect_sorted_rows(warehouse.read("county_burden"))
    assert warehouse.release == 1 and sum(row[1] for row in burden) == len(BATCHES)

    def raise_failure(*args):
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr("wardbook.plans.refresh.stage_extracts", raise_failure)
        full_refresh(staging.limit(1), tmp_path, NOW)
    reopened = Warehouse(spark, tmp_path)
    assert reopened.release == 1 and reopened.read("discharges").count() == len(BATCHES)
    assert collect_sorted_rows(read_extract(reopened, "county_burden")) == burden

    reordered = table(spark, "stg_discharges", BATCHES[::-1])
    assert (
        collect_sorted_rows(
            full_refresh(reordered, tmp_path, NOW).read("county_burden")
        )
        == burden
    )
