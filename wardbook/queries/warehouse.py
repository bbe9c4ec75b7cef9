"""Queries that create, load, update and publish the warehouse."""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analytics.filters import ALL_STAYS, FilterPreset
from wardbook.analytics.measures import total_charges
from wardbook.facts.amendments import CORRECTED_COLUMNS
from wardbook.facts.ids import max_discharge_id, with_ids_in_arrival_order
from wardbook.functions.columns import alias_columns
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.lookup import lookup
from wardbook.plans import (
    dashboard,
    deliver,
    fact_upkeep,
    ingest,
    load,
    publish,
    refresh,
    setup,
)
from wardbook.plans.fact_steps import VIOLATIONS_TABLE
from wardbook.queries.trial import (
    RUN_TIME,
    DISCHARGE_LOCATION_TABLES,
    read_table_stream,
    create_trial_warehouse,
)
from wardbook.schemas import (
    FACT_TABLE,
    STAY_VALUE_COLUMNS,
    WAREHOUSE_TABLES,
    YEAR_COLUMN,
)
from wardbook.sources.scratch import new_scratch_path
from wardbook.sources.tables import read_table, read_tables
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.cleaning import CLEANED_COLUMNS
from wardbook.streaming.stays import start_loading

_TRIAL_LOAD_ID = "trial"
_SELECTIONS = (
    ALL_STAYS,
    FilterPreset("year_2023", years=[2023]),
    FilterPreset(
        "winter_cohort",
        genders=["Female"],
        races=["Black/African American", "Hispanic/Latino"],
        start=date(2022, 11, 15),
        end=date(2023, 2, 15),
    ),
)

# Label columns identify a row in each dashboard extract; metric columns span all extracts.
_EXTRACT_LABEL_COLUMNS = {
    "diagnosis_ranking": ("primary_diagnosis",),
    "county_burden": ("county_name",),
    "demographic_breakdown": ("gender", "race_ethnicity"),
    "payer_mix": ("payer",),
    "top_diagnoses_by_county": ("county_name", "primary_diagnosis"),
}
_EXTRACT_METRIC_COLUMNS = (
    "admissions",
    "avg_charges",
    "avg_los",
    "diagnosis_rank",
    "hospital_count",
    "admissions_per_hospital",
    "burden_percentile",
    "pct_of_total",
)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the four warehouse tables, seed the five standard payers and list the columns."""
    warehouse = create_trial_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    setup.create_warehouse(warehouse, RUN_TIME)
    return setup.describe_warehouse(Warehouse(spark, warehouse.root))


def ingest_discharge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered CSV line into staging columns, or report its quarantine reason."""
    lines = read_table(spark, data_dir, "discharge_file_lines")
    return ingest.ingest_lines(create_trial_warehouse(spark, data_dir), lines, RUN_TIME)


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file load twice and return each delivered line with its status and fact row."""
    lines = read_table(spark, data_dir, "discharge_file_lines")
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    for _ in range(2):
        deliver.load_delivered_files(warehouse, lines, RUN_TIME)
    line_columns = ["file_name", "line_no", "line_status"]
    stay_columns = ["discharge_id", "facility_name", "county_code", *CLEANED_COLUMNS]
    return deliver.reconcile_loaded_lines(warehouse).select(
        *line_columns, *stay_columns
    )


def clean_and_load_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dimensions, append the cleaned rows and return both existing and new stays."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    facilities = warehouse.read("facilities").select(
        "facility_id", "facility_name", "county_code"
    )
    return lookup(warehouse.read(FACT_TABLE), facilities, "facility_id").select(
        "discharge_id",
        F.col("load_id").eqNullSafe(_TRIAL_LOAD_ID).alias("is_new"),
        *facilities.columns,
        *CLEANED_COLUMNS,
        "created_at",
        "updated_at",
    )


def post_load_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging and report the fact table's row counts, unknown values and facility coverage."""
    return _create_loaded_warehouse(spark, data_dir).read(load.HEALTH_TABLE)


def load_batches_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, restart it and count stays per batch and hospital."""
    staging = read_table(spark, data_dir, "stg_discharges")
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    loads = load.batch_loads(warehouse, staging, RUN_TIME)
    for batch_load in loads[:-1]:
        batch_load.run()
    for interrupted_load in loads[-1:]:
        interrupted_load.upsert_dimensions(interrupted_load.senders())
    reopened_warehouse = Warehouse(spark, warehouse.root)
    load.load_batches(reopened_warehouse, staging, RUN_TIME)
    load_summary = load.summarise_loads(reopened_warehouse)
    return load_summary.selectExpr("int(load_id) AS batch_no", "* EXCEPT (load_id)")


def publish_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard extracts and read them back."""
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    dashboard.publish_extracts(warehouse)
    return _read_published_extracts(warehouse)


def refresh_dashboard_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish extracts for three filter presets, load staging, republish and read them back."""
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    publish_jobs = {
        selection.name: partial(
            dashboard.publish_extracts, warehouse, selection=selection
        )
        for selection in _SELECTIONS
    }
    run_concurrently(spark, publish_jobs)
    load.clean_and_load(
        warehouse, read_table(spark, data_dir, "stg_discharges"), RUN_TIME
    )
    run_concurrently(spark, publish_jobs)
    return _union_by_name(
        _read_published_extracts(warehouse, selection).select(
            F.lit(selection.name).alias("selection_name"), "*"
        )
        for selection in _SELECTIONS
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from staging alone and return the five dashboard extracts."""
    staging = read_table(spark, data_dir, "stg_discharges")
    warehouse = refresh.full_refresh(
        staging, new_scratch_path(spark, "warehouse"), RUN_TIME
    )
    return _read_published_extracts(warehouse)


def validate_and_publish_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each stay and return its status and failed validation rules."""
    validated = fact_upkeep.validate_and_publish(
        create_trial_warehouse(spark, data_dir, FACT_TABLE, "facilities")
    )
    return validated.select("discharge_id", "is_published", "failed_rules")


def repair_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set negative lengths of stay, negative charges and out-of-range ages to null."""
    stays = fact_upkeep.repair_out_of_range(
        create_trial_warehouse(spark, data_dir, FACT_TABLE), RUN_TIME
    )
    return stays.select(
        "discharge_id",
        "length_of_stay",
        "age",
        "total_charges",
        "updated_at",
        "values_nulled",
    )


def backfill_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill `age_group` for stays loaded before the column was added to the fact table."""
    stays = fact_upkeep.backfill_age_group(
        create_trial_warehouse(spark, data_dir, FACT_TABLE)
    )
    return stays.select("discharge_id", "age", "age_group")


def assign_discharge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to staging rows in arrival order, after the fact table's maximum ID."""
    staging, stays = read_tables(spark, data_dir, "stg_discharges", FACT_TABLE)
    arrivals = staging.select("received_at", "source_row_id")
    with_ids = with_ids_in_arrival_order(arrivals, max_discharge_id(stays))
    return with_ids.select("discharge_id", *arrivals.columns)


def write_fact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table into sorted year partitions and aggregate by year, gender and race."""
    compacted = publish.compact(
        create_trial_warehouse(spark, data_dir, FACT_TABLE), FACT_TABLE
    )
    return compacted.groupBy(YEAR_COLUMN, "gender", "race_ethnicity").agg(
        *alias_columns(
            stays=F.count("*"),
            first_admission=F.min("admission_date"),
            last_admission=F.max("admission_date"),
            total_charges=F.sum("total_charges"),
        )
    )


def maintain_fact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run corrections, a load and an upsert, then return the stays with their partition year."""
    staging, corrections = read_tables(
        spark, data_dir, "stg_discharges", "discharge_corrections"
    )
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    publish.compact(warehouse, FACT_TABLE)
    fact_upkeep.merge_corrections(warehouse, corrections, RUN_TIME)
    load.clean_and_load(warehouse, staging.filter("batch_no <= 2"), RUN_TIME)
    fact_upkeep.upsert_by_source_id(warehouse, staging.filter("batch_no > 2"), RUN_TIME)
    stays = warehouse.read(FACT_TABLE).select(
        "discharge_id", YEAR_COLUMN, *CLEANED_COLUMNS
    )
    return stays.drop("age_group")


def merge_discharge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest corrections into the stays, setting `updated_at` only on changed rows."""
    corrections = read_table(spark, data_dir, "discharge_corrections")
    warehouse = create_trial_warehouse(spark, data_dir, FACT_TABLE)
    return fact_upkeep.merge_corrections(warehouse, corrections, RUN_TIME).select(
        "discharge_id", *CORRECTED_COLUMNS, "created_at", "updated_at", "is_changed"
    )


def upsert_resubmitted_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging rows by source ID so that resubmitted stays update existing fact rows."""
    staging = read_table(spark, data_dir, "stg_discharges")
    warehouse = create_trial_warehouse(spark, data_dir, FACT_TABLE, "facilities")
    return fact_upkeep.upsert_by_source_id(warehouse, staging, RUN_TIME).select(
        "discharge_id", *STAY_VALUE_COLUMNS, "source_row_id", "updated_at", "outcome"
    )


def audit_fact_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule violations among the stays written by an upsert and by a streaming load."""
    staging = read_table(spark, data_dir, "stg_discharges")
    stream_warehouse = create_trial_warehouse(spark, data_dir, "facilities")
    upsert_warehouse = create_trial_warehouse(spark, data_dir, FACT_TABLE, "facilities")
    query = start_loading(read_table_stream(spark, data_dir), stream_warehouse)
    fact_upkeep.upsert_by_source_id(upsert_warehouse, staging, RUN_TIME)
    query.awaitTermination()
    return upsert_warehouse.read(VIOLATIONS_TABLE).union(
        stream_warehouse.read(VIOLATIONS_TABLE)
    )


def remove_reloaded_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates created by repeated loads and return the remaining stays."""
    stays = fact_upkeep.deduplicate_reloaded_stays(
        create_trial_warehouse(spark, data_dir, FACT_TABLE)
    )
    return stays.select("discharge_id", "source_row_id", "copies_removed")


def refresh_summary_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly diagnosis summary incrementally, merging one year's load at a time."""
    stays = read_table(spark, data_dir, FACT_TABLE)
    warehouse = create_trial_warehouse(spark, data_dir)
    for year, new_stays in (publish.loads_by_year(stays) or {"empty": stays}).items():
        publish.merge_into_monthly_summary(warehouse, new_stays, load_id=year)
    return warehouse.read(publish.MONTHLY_TABLE).select(
        "admission_month",
        "primary_diagnosis",
        "admissions",
        total_charges(),
        "avg_charges",
        "avg_los",
    )


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    staging = read_table(spark, data_dir, "stg_discharges")
    load.clean_and_load(warehouse, staging, RUN_TIME, _TRIAL_LOAD_ID)
    return warehouse


def _read_published_extracts(
    warehouse: Warehouse, selection: FilterPreset = ALL_STAYS
) -> DataFrame:
    """All five extracts, as their fixed paths hold them; a figure that an extract lacks is null."""
    extracts = _union_by_name(
        dashboard.read_extract(warehouse, name, selection)
        .withColumnsRenamed(dict(zip(label_columns, ("label_1", "label_2"))))
        .withColumnRenamed("total_admissions", "admissions")
        .withColumn("extract_name", F.lit(name))
        for name, label_columns in _EXTRACT_LABEL_COLUMNS.items()
    )
    return extracts.select(
        "extract_name", "label_1", "label_2", *_EXTRACT_METRIC_COLUMNS
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
