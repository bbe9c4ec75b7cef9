"""Test the output and idempotency of warehouse maintenance jobs."""

from datetime import timedelta

import pytest

from tests.made_up import (
    DEFAULT_TIMESTAMP,
    NOW,
    records,
    collect_sorted_rows,
    table,
    create_test_warehouse,
)
from wardbook.constraints import ConstraintViolation
from wardbook.dimensions.key_changes import COUNTY_KEY, FACILITY_KEY
from wardbook.plans import dimension_upkeep, fact_upkeep, setup
from wardbook.plans.fact_steps import VIOLATIONS_TABLE, UNMATCHED_TABLE
from wardbook.schemas import SCHEMAS, STORED_FACT_SCHEMA, YEAR_COLUMN
from wardbook.sources.tables import read_table
from wardbook.sources.warehouse import Warehouse

JOBS = {
    "validate": lambda warehouse, read_input, now: fact_upkeep.validate_and_publish(
        warehouse
    ),
    "repair": lambda warehouse, read_input, now: fact_upkeep.repair_out_of_range(
        warehouse, now
    ),
    "backfill": lambda warehouse, read_input, now: fact_upkeep.backfill_age_group(
        warehouse
    ),
    "remove copies": lambda warehouse, read_input, now: fact_upkeep.deduplicate_reloaded_stays(
        warehouse
    ),
    "correct": lambda warehouse, read_input, now: fact_upkeep.merge_corrections(
        warehouse, read_input("discharge_corrections"), now
    ),
    "upsert": lambda warehouse, read_input, now: fact_upkeep.upsert_by_source_id(
        warehouse, read_input("stg_discharges"), now
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_stores_returned_rows_and_is_idempotent(spark, tmp_path, awkward_dir, job):
    def read_input(name):
        return read_table(spark, awkward_dir, name)

    def collect_all_tables():
        reopened = Warehouse(spark, tmp_path)
        return {
            name: collect_sorted_rows(reopened.read(name))
            for name in reopened.table_names()
        }

    warehouse = Warehouse(spark, tmp_path)
    setup.adopt_tables(warehouse, awkward_dir)
    result_df = JOBS[job](warehouse, read_input, NOW)
    if job == "validate":
        result_df = result_df.filter("is_published")
    stored_df = warehouse.read("discharges")
    assert stored_df.drop("age_group").schema == STORED_FACT_SCHEMA
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        result_df.select(*stored_df.columns)
    )
    assert collect_sorted_rows(stored_df.drop(YEAR_COLUMN)) != collect_sorted_rows(
        read_input("discharges")
    )

    after_first_run = collect_all_tables()
    JOBS[job](warehouse, read_input, NOW + timedelta(days=1))
    assert collect_all_tables() == after_first_run


def test_every_stay_is_either_published_or_quarantined_unchanged(
    spark, tmp_path, awkward_dir
):
    warehouse = Warehouse(spark, tmp_path)
    setup.adopt_tables(warehouse, awkward_dir)
    fact_upkeep.validate_and_publish(warehouse)
    quarantined_df = warehouse.read(fact_upkeep.QUARANTINE_TABLE).drop("failed_rules")
    combined_df = warehouse.read("discharges").union(quarantined_df).drop(YEAR_COLUMN)
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        read_table(spark, awkward_dir, "discharges")
    )


def test_merge_corrections_sets_updated_at_and_stores_unmatched_rows(spark, tmp_path):
    warehouse = create_test_warehouse(
        spark, tmp_path, discharges=[{"discharge_id": n} for n in range(9)]
    )
    corrections = records(
        "correction_id discharge_id corrected_at payer",
        (1, 4, DEFAULT_TIMESTAMP, "Other"),
        (2, 77, DEFAULT_TIMESTAMP, "Other"),
    )
    fact_upkeep.merge_corrections(
        warehouse, table(spark, "discharge_corrections", corrections), NOW
    )
    stays_df = warehouse.read("discharges")
    assert collect_sorted_rows(
        stays_df.filter("payer = 'Other'"), "discharge_id updated_at"
    ) == [(4, NOW)]
    assert collect_sorted_rows(warehouse.read(UNMATCHED_TABLE), "correction_id") == [
        (2,)
    ]


def test_upsert_recomputes_age_group_and_does_not_reuse_ids(spark, tmp_path):
    stays = records("discharge_id source_row_id age", (5, "a", 10))
    warehouse = create_test_warehouse(spark, tmp_path, discharges=stays)
    fact_upkeep.backfill_age_group(warehouse)
    for batch in ([(" a", "70"), ("b", "20"), (" ", "30")], [("c", "40")]):
        staging_df = table(
            spark, "stg_discharges", records("source_row_id age_raw", *batch)
        )
        fact_upkeep.upsert_by_source_id(warehouse, staging_df, NOW)
    stored_rows = collect_sorted_rows(
        warehouse.read("discharges"), "discharge_id source_row_id age_group"
    )
    assert [row[1:] for row in stored_rows] == [
        ("a", "65+"),
        ("b", "18–29"),
        ("c", "30–44"),
    ]
    assert 5 == stored_rows[0][0] < stored_rows[1][0] < stored_rows[2][0]
    assert collect_sorted_rows(
        warehouse.read(fact_upkeep.UNIDENTIFIED_TABLE), "age_raw"
    ) == [("30",)]


def test_upsert_stores_invalid_rows_and_reports_violations_only_for_upserted_rows(
    spark, tmp_path
):
    stays = records(
        "discharge_id source_row_id age", (1, "resent", 30), (2, "left alone", -1)
    )
    facilities = records("facility_id facility_name", (7, "St Mary"))
    warehouse = create_test_warehouse(
        spark, tmp_path, discharges=stays, facilities=facilities
    )
    staging_rows = records(
        "source_row_id facility_name_raw primary_diagnosis_raw",
        ("resent", "Elsewhere", "x" * 256),
        ("new", "Elsewhere", "Flu"),
        ("sound", "St Mary", "x" * 255),
    )
    fact_upkeep.upsert_by_source_id(
        warehouse, table(spark, "stg_discharges", staging_rows), NOW
    )
    stored_df = warehouse.read("discharges")
    violations_df = warehouse.read(VIOLATIONS_TABLE)
    assert collect_sorted_rows(
        violations_df, "source_row_id written_by failed_rules"
    ) == [
        ("new", "upsert", "facility_missing"),
        ("resent", "upsert", "facility_missing,text_too_long"),
    ]
    columns = "discharge_id source_row_id primary_diagnosis"
    assert stored_df.count() == 4 and set(
        collect_sorted_rows(violations_df, columns)
    ) < set(collect_sorted_rows(stored_df, columns))


def test_upsert_raises_on_null_received_at(spark, tmp_path):
    staging_df = table(
        spark, "stg_discharges", records("source_row_id received_at", ("a", None))
    )
    with pytest.raises(ConstraintViolation, match="received_at"):
        fact_upkeep.upsert_by_source_id(
            create_test_warehouse(spark, tmp_path), staging_df, NOW
        )


@pytest.fixture
def hospitals(spark, tmp_path):
    return create_test_warehouse(
        spark,
        tmp_path,
        counties=records(
            "county_code county_name", ("a", "Alder"), ("b", "Birch"), ("c", "Cedar")
        ),
        facilities=records("facility_id county_code", *zip(range(1, 7), "AAAAAB")),
        discharges=records(
            "discharge_id facility_id", (1, 1), (2, 1), (3, 2), (4, 99), (5, None)
        ),
    )


def test_rekey_cascades_accepted_changes_and_reports_rejections(spark, hospitals):
    rekey_requests = [(1, 50), (1, 10), (2, 1), (3, 30), (4, 30), (5, None), (99, 98)]
    changes = records(
        "change_id change_kind facility_id new_facility_id",
        *(
            (change_id, "rekey", *key_pair)
            for change_id, key_pair in enumerate(rekey_requests)
        ),
    )
    dimension_upkeep.cascade_rekey(
        hospitals, table(spark, "facility_changes", changes), FACILITY_KEY
    )
    for name in ("facilities", "discharges"):
        assert hospitals.read(name).drop(YEAR_COLUMN).schema == SCHEMAS[name]
    assert [row[0] for row in collect_sorted_rows(hospitals.read("facilities"))] == [
        2,
        3,
        4,
        5,
        6,
        10,
    ]
    assert [row[1] for row in collect_sorted_rows(hospitals.read("discharges"))] == [
        10,
        10,
        2,
        99,
        None,
    ]
    assert collect_sorted_rows(
        hospitals.read("refused_facilities_rekeys"), "facility_id refusal"
    ) == [
        (2, "new_key_taken"),
        (3, "new_key_contested"),
        (4, "new_key_contested"),
        (5, "new_key_missing"),
        (99, "not_found"),
    ]


def test_rekey_raises_on_duplicate_keys(spark, tmp_path):
    warehouse = create_test_warehouse(
        spark, tmp_path, counties=records("county_code", ("é",), ("E",))
    )
    with pytest.raises(ConstraintViolation):
        dimension_upkeep.cascade_rekey(
            warehouse, table(spark, "county_changes", []), COUNTY_KEY
        )


def test_delete_checks_references_against_pre_delete_state(spark, hospitals):
    facility_deletes = records(
        "change_id change_kind facility_id", (1, "delete", 1), (2, "delete", 6)
    )
    county_deletes = records(
        "change_id change_kind county_code", (1, "delete", "b"), (2, "delete", "C")
    )
    changes = {
        FACILITY_KEY: table(spark, "facility_changes", facility_deletes),
        COUNTY_KEY: table(spark, "county_changes", county_deletes),
    }
    original_fact_table = hospitals.table("discharges")
    dimension_upkeep.delete_unreferenced(hospitals, changes)
    assert [row[0] for row in collect_sorted_rows(hospitals.read("facilities"))] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert [row[0] for row in collect_sorted_rows(hospitals.read("counties"))] == [
        "a",
        "b",
    ]
    assert hospitals.table("discharges") == original_fact_table
