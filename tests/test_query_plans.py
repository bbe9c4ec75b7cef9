"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql import functions as F

from wardbook.analytics.demographics import payer_mix
from wardbook.analytics.filters import slice_by_admission_period, slice_by_demographics
from wardbook.dimensions.facilities import resolve_facility
from wardbook.facts.ids import with_unique_ids
from wardbook.plans.dashboard import publish_extracts
from wardbook.plans.load import publish_health_report
from wardbook.plans.setup import adopt_tables
from wardbook.queries import analytics, cleaning
from wardbook.sources.deliveries import read_numbered_lines
from wardbook.sources.tables import read_table, read_tables
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.cleaning import CLEANED_COLUMNS, clean_rows

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_runs_in_single_codegen_stage(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.clean_discharge_rows(spark, sample_dir), "codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", plan)
    assert int(max_method_size) < MAX_COMPILED_METHOD_BYTES
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_load_with_small_dimension_fits_jit_limit_and_avoids_shuffle(
    spark, sample_dir, plan_of
):
    staging_df, facilities_df = read_tables(
        spark, sample_dir, "stg_discharges", "facilities"
    )
    stays_df = with_unique_ids(
        resolve_facility(clean_rows(staging_df), facilities_df), after=0
    )
    plan = plan_of(
        stays_df.select("discharge_id", "facility_id", *CLEANED_COLUMNS), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < MAX_COMPILED_METHOD_BYTES
    )
    assert "Exchange hashpartitioning" not in plan


def test_dashboard_filters_are_pushed_down(spark, sample_dir, plan_of):
    stays_df = slice_by_demographics(
        read_table(spark, sample_dir, "discharges"), genders=["Female"]
    )
    plan = plan_of(slice_by_admission_period(stays_df, years=[2021]))
    pushed_filters = plan.split("PushedFilters")[1]
    assert "EqualTo(gender,Female)" in pushed_filters
    assert "GreaterThanOrEqual(admission_date,2021-01-01)" in pushed_filters


def test_county_burden_prunes_fact_scan_to_one_column(spark, sample_dir, plan_of):
    plan = plan_of(analytics.county_burden(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "discharges.parquet" in line]
    assert scan.endswith("ReadSchema: struct<facility_id:bigint>")


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        analytics.diagnosis_ranking(spark, sample_dir)
    )
    county_plan = plan_of(analytics.top_diagnoses_by_county(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", county_plan)


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (lambda warehouse: payer_mix(warehouse.read("discharges")).collect(), 1),
        (
            lambda warehouse: publish_health_report(
                warehouse, warehouse.spark.range(1)
            ),
            1,
        ),
        (publish_extracts, 3),
    ],
    ids=["payer mix", "health report", "five extracts"],
)
def test_fact_table_scan_count(spark, tmp_path, awkward_dir, monkeypatch, job, passes):
    warehouse = Warehouse(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)
    adopt_tables(warehouse, awkward_dir)
    tables = {name: warehouse.read(name) for name in warehouse.table_names()}
    fact_row_count = tables["discharges"].count()
    count_row_udf = F.udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    tables["discharges"] = tables["discharges"].filter(count_row_udf("discharge_id"))
    monkeypatch.setattr(warehouse, "read", tables.get)
    job(warehouse)
    assert rows_read.value == passes * fact_row_count


def test_reading_delivery_headers_does_not_rescan_files(spark, tmp_path, plan_of):
    (tmp_path / "a.csv").write_text("age_raw\n7\n")
    lines_df = read_numbered_lines(spark, tmp_path)
    assert "FileScan" in plan_of(lines_df) and "FileScan" not in plan_of(
        lines_df.filter("line_no = 1")
    )
