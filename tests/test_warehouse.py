"""Test table staging and publishing, and the warehouse setup and publishing jobs."""

from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import (
    DEFAULT_TIMESTAMP,
    NOW,
    records,
    collect_sorted_rows,
    table,
    create_test_warehouse,
)
from wardbook.analytics.filters import FilterPreset
from wardbook.constraints import RULES
from wardbook.operators.pinning import checkpoint
from wardbook.plans import dashboard, publish, setup
from wardbook.plans.audit import get_table_rules
from wardbook.plans.fact_upkeep import repair_out_of_range
from wardbook.schemas import SCHEMAS, WAREHOUSE_TABLES, YEAR_COLUMN
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.stored import StoredTable
from wardbook.sources.warehouse import Warehouse


@pytest.fixture
def adopted(spark, tmp_path, awkward_dir):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    setup.adopt_tables(warehouse, awkward_dir)
    return warehouse


def test_readers_see_only_published_data_and_old_releases_stay_readable(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    for release in range(1, 7):
        staged_table = warehouse.stage("numbers", spark.range(release))
        assert Warehouse(spark, tmp_path).release == release - 1
        warehouse.publish(
            {"numbers": staged_table}, {"numbers": {f"note {release}": release}}
        )
    assert Warehouse(spark, tmp_path).read("numbers").count() == 6
    assert Warehouse(spark, tmp_path).note("numbers", "note 1") == 1
    assert Warehouse(spark, tmp_path, release=2).read("numbers").count() == 2


def test_stale_writer_cannot_overwrite_newer_release(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    stale_writer = Warehouse(spark, tmp_path)
    writer.publish({"numbers": writer.stage("numbers", spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"numbers": stale_writer.stage("numbers", spark.range(2))})
    assert Warehouse(spark, tmp_path).read("numbers").count() == 1


def test_updating_partitioned_table_preserves_partition_columns(spark, tmp_path):
    rows = records("discharge_id age payer", (1, -1, "Other"), (2, 30, "Medicare"))
    stays_df = table(spark, "discharges", rows)
    stays_df.write.parquet(str(tmp_path / "discharges.parquet"), partitionBy="payer")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    setup.adopt_tables(warehouse, tmp_path)
    repair_out_of_range(warehouse, NOW)
    repaired_df = warehouse.read("discharges")
    assert repaired_df.columns == [*stays_df.columns, YEAR_COLUMN]
    assert collect_sorted_rows(repaired_df, "age payer") == [
        (None, "Other"),
        (30, "Medicare"),
    ]


def test_scratch_files_use_configured_checkpoint_dir(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert checkpoint(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*"))
    assert str(tmp_path) in new_scratch_path(spark, "trial")


def test_compaction_merges_files_and_preserves_rows_and_metadata(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    fragmented_table = warehouse.stage("n", spark.range(0, 40, numPartitions=10))
    warehouse.publish({"n": fragmented_table}, {"n": {"last_id": 39}})
    publish.compact(warehouse, "n")
    assert collect_sorted_rows(warehouse.read("n")) == collect_sorted_rows(
        fragmented_table.read()
    )
    assert (
        len(warehouse.read("n").inputFiles()) == 1
        and warehouse.note("n", "last_id") == 39
    )


def test_create_warehouse_is_independent_of_existing_state(spark, tmp_path, adopted):
    new_warehouse = Warehouse(spark, tmp_path / "fresh")
    adopted.publish(
        {"payers": StoredTable(spark, SCHEMAS["payers"], (f"{tmp_path}/gone",))}
    )
    for warehouse in (new_warehouse, adopted, adopted):
        setup.create_warehouse(warehouse, NOW)
    column_metadata = collect_sorted_rows(setup.describe_warehouse(new_warehouse))
    assert column_metadata == collect_sorted_rows(
        setup.describe_warehouse(Warehouse(spark, adopted.root))
    )
    assert (
        "discharges",
        "total_charges",
        11,
        "decimal(12,2)",
        False,
        0,
    ) in column_metadata
    assert ("payers", "payer_code", 1, "string", True, 5) in column_metadata
    assert sum(row[4] for row in column_metadata) == 13
    for name in WAREHOUSE_TABLES:
        assert (
            spark.read.parquet(*new_warehouse.table(name).paths).schema == SCHEMAS[name]
        )
        assert (
            new_warehouse.note(name, "rules")
            and get_table_rules(new_warehouse, name) == RULES[name]
        )


def test_seeding_inserts_only_missing_rows_and_is_idempotent(spark, tmp_path):
    warehouse = create_test_warehouse(
        spark,
        tmp_path,
        counties=records("county_code county_name", ("99", "ÚNKNOWN")),
        facilities=records(
            "facility_id facility_name county_code", (7, "Unknown Facility ", "99")
        ),
        payers=records(
            "payer_code display_name", ("MEDICARE", "Federal"), ("X", "other")
        ),
    )
    setup.seed_dimensions(warehouse, NOW)
    assert collect_sorted_rows(warehouse.read("counties"), "county_code") == [("99",)]
    assert collect_sorted_rows(warehouse.read("facilities")) == [
        (7, None, "Unknown Facility ", "99", DEFAULT_TIMESTAMP),
        (8, "UNK", "Unknown Facility", "UNK", NOW),
    ]
    payer_codes = [
        code for (code,) in collect_sorted_rows(warehouse.read("payers"), "payer_code")
    ]
    assert payer_codes == ["Commercial", "MEDICARE", "Medicaid", "Unknown", "X"]
    reseeded = setup.seed_dimensions(warehouse, NOW)
    assert all(
        dimension_df.filter("is_new").isEmpty() for dimension_df in reseeded.values()
    )


def test_extracts_contain_expected_rows_in_order(spark, tmp_path):
    stays = records(
        "discharge_id facility_id primary_diagnosis total_charges length_of_stay gender payer",
        (1, 1, "Sepsis", Decimal("100.00"), 1, "Female", "Medicare"),
        (2, 1, "SEPSIS", Decimal("100.01"), 2, "Female", "Medicare"),
        (3, 2, "Asthma", Decimal("50"), None, "Male", "Medicaid"),
        (4, 3, "Sepsis", None, 2, "Female", "Medicare"),
        (5, 3, "Asthma", Decimal("70"), 4, "Male", "Other"),
        (6, 3, "Asthma", Decimal("90"), 5, "Female", "Medicaid"),
        (7, 4, None, None, None, "Male", "Medicare"),
    )
    facilities = records("facility_id county_code", *zip(range(1, 6), "AABCA"))
    counties = records(
        "county_code county_name", ("A", "Alder"), ("B", "Birch"), ("C", "Cedar")
    )
    warehouse = create_test_warehouse(
        spark, tmp_path, discharges=stays, facilities=facilities, counties=counties
    )
    dashboard.publish_extracts(warehouse)
    expected = {
        "diagnosis_ranking": [
            ("Asthma", 3, 70.0, 4.5, 1),
            ("SEPSIS", 3, 100.01, 1.7, 1),
            (None, 1, None, None, 3),
        ],
        "county_burden": [
            ("Birch", 3, 1, 3, 1),
            ("Alder", 3, 2, 1.5, 0.5),
            ("Cedar", 1, 1, 1, 0),
        ],
        "demographic_breakdown": [("Female", None, 4, 57.14), ("Male", None, 3, 42.86)],
        "payer_mix": [
            ("Medicare", 4, 57.14),
            ("Medicaid", 2, 28.57),
            ("Other", 1, 14.29),
        ],
        "top_diagnoses_by_county": [
            ("Alder", "SEPSIS", 2),
            ("Alder", "Asthma", 1),
            ("Birch", "Asthma", 2),
            ("Birch", "Sepsis", 1),
            ("Cedar", None, 1),
        ],
    }
    assert {name: warehouse.read(name).collect() for name in expected} == expected


def test_csv_extracts_replace_parquet_extracts_losslessly(spark, tmp_path):
    labels = [
        None,
        "",
        " ",
        " a, b ",
        '"',
        '""',
        "tab\t",
        "é",
        "\\N",
        "a\\",
        "#x",
        "null",
    ]
    labels += ["two\nlines", "two\r\nlines", "return\r"]
    stays = records(
        "discharge_id payer primary_diagnosis", *zip(range(99), labels, labels)
    )
    warehouse = create_test_warehouse(spark, tmp_path, discharges=stays)
    dashboard.publish_extracts(warehouse, "parquet")
    extract_names = set(warehouse.table_names()) - set(WAREHOUSE_TABLES)
    parquet_rows = {
        name: collect_sorted_rows(warehouse.read(name)) for name in extract_names
    }
    dashboard.publish_extracts(warehouse, "csv")
    assert {
        name: collect_sorted_rows(warehouse.read(name)) for name in extract_names
    } == parquet_rows
    csv_path = tmp_path / "warehouse" / "dashboard" / "all" / "payer_mix.csv"
    assert csv_path.read_text().startswith("payer,admissions,pct_of_total\n")


def test_republishing_overwrites_extract_paths_in_all_existing_formats(spark, tmp_path):
    stays = records(
        "discharge_id gender payer", (1, "Female", "Medicare"), (2, "Male", "Other")
    )
    warehouse = create_test_warehouse(spark, tmp_path, discharges=stays)
    women_preset = FilterPreset("women", genders=["Female"])
    no_match_preset = FilterPreset("nobody", years=[1999])
    dashboard.publish_extracts(warehouse, "parquet", women_preset)
    paths = [
        dashboard.extract_path(warehouse, "payer_mix", fmt, women_preset)
        for fmt in ("parquet", "csv")
    ]
    assert collect_sorted_rows(spark.read.parquet(paths[0])) == [("Medicare", 1, 100.0)]
    unrelated_file = tmp_path / "warehouse" / "dashboard" / "women" / "notes.txt"
    unrelated_file.write_text("left here by an analyst")

    staged_copy = warehouse.stage("discharges", warehouse.read("discharges"))
    warehouse.publish({"discharges": warehouse.extended("discharges", staged_copy)})
    dashboard.publish_extracts(warehouse, "csv", women_preset)
    dashboard.publish_extracts(warehouse, "parquet", no_match_preset)
    assert collect_sorted_rows(spark.read.parquet(paths[0])) == [("Medicare", 2, 100.0)]
    assert collect_sorted_rows(spark.read.csv(paths[1], header=True)) == [
        ("Medicare", "2", "100.0")
    ]
    assert (
        dashboard.read_extract(warehouse, "payer_mix", no_match_preset).isEmpty()
        and unrelated_file.exists()
    )


@pytest.mark.parametrize(
    "selection", [{"name": "../up"}, {"name": "all", "years": [2023]}]
)
def test_filter_preset_rejects_unsafe_or_reserved_names(selection):
    with pytest.raises(ValueError):
        FilterPreset(**selection)


def test_monthly_summary_merge_is_idempotent_per_load_id(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    columns = "admission_date primary_diagnosis total_charges"
    initial_df = table(
        spark,
        "discharges",
        records(columns, (date(2022, 3, 9), "flu", Decimal("1.00"))),
    )
    late_df = table(
        spark,
        "discharges",
        records(columns, (date(2022, 3, 1), "Flú", Decimal("2.01"))),
    )
    for load_id, stays_df in (
        ("a", initial_df),
        ("b", late_df),
        ("a", initial_df),
        ("b", late_df),
    ):
        publish.merge_into_monthly_summary(warehouse, stays_df, load_id)
    summary_df = warehouse.read(publish.MONTHLY_TABLE)
    assert collect_sorted_rows(
        summary_df, "primary_diagnosis admissions avg_charges"
    ) == [("Flú", 2, 1.51)]
