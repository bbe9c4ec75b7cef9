"""Check that every write path keeps the fact table partitioned by admission year."""

from datetime import date

import pyarrow.parquet as pq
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
from wardbook.analytics.filters import slice_by_admission_period
from wardbook.plans import fact_upkeep, load, publish, revisions, setup
from wardbook.schemas import FACT_TABLE, FACT_SORT_COLUMNS, YEAR_COLUMN
from wardbook.sources.stored import with_admission_year
from wardbook.sources.warehouse import Warehouse

STAYS = records(
    "discharge_id source_row_id admission_date",
    (1, "old", date(2021, 5, 1)),
    (2, "moves in", date(2022, 12, 31)),
    (3, "moves out", date(2023, 1, 1)),
    (4, "stays", date(2023, 6, 1)),
    (5, "undated", None),
)


def create_year_partitioned_warehouse(spark, base_dir):
    warehouse = create_test_warehouse(spark, base_dir)
    stays = with_admission_year(table(spark, FACT_TABLE, STAYS))
    stays.write.parquet(
        str(base_dir / "by year" / f"{FACT_TABLE}.parquet"), partitionBy=YEAR_COLUMN
    )
    setup.adopt_tables(warehouse, base_dir / "by year")
    return warehouse


def corrupt_other_year_partitions(base_dir, year):
    """Zero out the files in all other year partitions so reads fail without partition pruning."""
    for file in base_dir.rglob(f"{YEAR_COLUMN}=*/**/*.parquet"):
        if f"{YEAR_COLUMN}={year}" not in file.parts:
            file.write_bytes(b"\0" * file.stat().st_size)


def assert_files_are_sorted(warehouse_dir):
    files = list((warehouse_dir / FACT_TABLE).rglob("*.parquet"))
    assert files and all(
        file.parents[1].name.startswith(f"{YEAR_COLUMN}=") for file in files
    )
    for file in files:
        rows = pq.ParquetFile(file).read(list(FACT_SORT_COLUMNS))
        sort_keys = [(name, "ascending") for name in FACT_SORT_COLUMNS]
        assert rows == rows.sort_by(sort_keys, null_placement="at_start")


def test_partition_pruning_returns_full_year_after_adopt_load_and_upsert(
    spark, tmp_path
):
    warehouse = create_year_partitioned_warehouse(spark, tmp_path)
    assert not (tmp_path / "warehouse" / FACT_TABLE).exists()

    columns = "source_row_id admission_date_raw"
    load_rows = records(
        columns, ("loaded", "2023-03-01"), ("loaded late", "2022-03-01")
    )
    upsert_rows = records(
        columns, ("moves in", "1/2/2023"), ("moves out", None), ("new", "2023-9-9")
    )
    load.Load(warehouse, table(spark, "stg_discharges", load_rows), NOW).run()
    fact_upkeep.upsert_by_source_id(
        warehouse, table(spark, "stg_discharges", upsert_rows), NOW
    )

    stays = warehouse.read(FACT_TABLE)
    assert (
        stays.filter(f"{YEAR_COLUMN} <=> year(admission_date)").count()
        == stays.count()
        == 8
    )
    corrupt_other_year_partitions(tmp_path, 2023)
    for period in (
        {"years": [2023]},
        {"start": date(2023, 1, 1), "end": date(2023, 12, 31)},
    ):
        actual = collect_sorted_rows(
            slice_by_admission_period(stays, **period), "source_row_id"
        )
        assert actual == [("loaded",), ("moves in",), ("new",), ("stays",)]


@pytest.mark.parametrize("folder", ["plain", "with space, 100% é+"])
@pytest.mark.parametrize("corrected", [1, 5])
def test_correction_rewrites_only_affected_partition(
    spark, tmp_path, folder, corrected
):
    warehouse = create_year_partitioned_warehouse(spark, tmp_path / folder)
    paths_before = set(warehouse.table(FACT_TABLE).paths)
    correction = records(
        "discharge_id corrected_at payer", (corrected, DEFAULT_TIMESTAMP, "Other")
    )
    fact_upkeep.merge_corrections(
        warehouse, table(spark, "discharge_corrections", correction), NOW
    )
    paths_after = set(warehouse.table(FACT_TABLE).paths)
    assert len(paths_before - paths_after) == len(paths_after - paths_before) == 1
    expected = [
        (discharge_id, "Other" if discharge_id == corrected else None)
        for discharge_id in range(1, 6)
    ]
    assert (
        collect_sorted_rows(warehouse.read(FACT_TABLE), "discharge_id payer")
        == expected
    )


def test_unpartitioned_fact_is_fully_partitioned_and_sorted_on_rewrite(
    spark, tmp_path, awkward_dir
):
    warehouse = Warehouse(spark, tmp_path)
    setup.adopt_tables(warehouse, awkward_dir)
    original = warehouse.read(FACT_TABLE)
    fact_upkeep.backfill_age_group(warehouse)
    compacted = publish.compact(warehouse, FACT_TABLE).drop("age_group")
    assert collect_sorted_rows(compacted) == collect_sorted_rows(original)
    assert_files_are_sorted(tmp_path)
    corrupt_other_year_partitions(tmp_path, 2021)
    stays_2021 = slice_by_admission_period(compacted, years=[2021])
    assert collect_sorted_rows(stays_2021) == collect_sorted_rows(
        original.filter("year(admission_date) = 2021")
    )


def test_ignores_stale_year_column_in_unpartitioned_fact(spark, tmp_path):
    stays = table(spark, FACT_TABLE, STAYS).withColumn(YEAR_COLUMN, F.lit(1999))
    stays.write.parquet(str(tmp_path / f"{FACT_TABLE}.parquet"))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    setup.adopt_tables(warehouse, tmp_path)
    assert (
        slice_by_admission_period(warehouse.read(FACT_TABLE), years=[2023]).count() == 2
    )


def test_partition_overwrite_merges_own_revisions_and_preserves_others(spark, tmp_path):
    warehouse = create_year_partitioned_warehouse(spark, tmp_path)
    fact = warehouse.table(FACT_TABLE)
    updates = fact.read().withColumn("age", F.expr("if(discharge_id = 3, -1, 40)"))
    revised = revisions.stage_revision(
        warehouse, FACT_TABLE, fact, updates, ["discharge_id"]
    )
    warehouse.publish({FACT_TABLE: revised})
    fact_upkeep.repair_out_of_range(warehouse, NOW)
    ages = [
        age
        for _, age in collect_sorted_rows(
            warehouse.read(FACT_TABLE), "discharge_id age"
        )
    ]
    assert (
        ages == [40, 40, None, 40, 40]
        and len(warehouse.table(FACT_TABLE).revisions) == 3
    )


@pytest.mark.parametrize(("rows", "is_rewritten"), [(50_000, False), (5, True)])
def test_revision_compaction_rewrites_table_only_for_large_revisions(
    spark, tmp_path, monkeypatch, rows, is_rewritten
):
    monkeypatch.setattr(revisions, "MAX_REVISION_WRITES", 2)
    warehouse = Warehouse(spark, tmp_path)
    base_table = warehouse.stage(
        "n", spark.range(rows).selectExpr("nullif(id, 0) AS id", "0 AS turn")
    )
    warehouse.publish({"n": base_table})
    for revision_no in range(1, 5):
        updates = (
            base_table.read()
            .filter(f"id IS NULL OR id = {revision_no}")
            .withColumn("turn", F.lit(revision_no))
        )
        revised = revisions.stage_revision(
            warehouse, "n", warehouse.table("n"), updates, ["id"]
        )
        warehouse.publish({"n": revised})
    assert (
        len(revised.revisions) <= 2
        and (revised.paths != base_table.paths) == is_rewritten
    )
    assert revised.read().count() == rows
    assert collect_sorted_rows(revised.read().filter("turn > 0")) == [
        (None, 4),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
