"""Constraint checks, health checks and data quality reports for staging and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import demographics, geography
from wardbook.operators.sampling import stratified_sample
from wardbook.quality import checks, health, staging_reports
from wardbook.queries.trial import DISCHARGE_LOCATION_TABLES
from wardbook.schemas import WAREHOUSE_TABLES
from wardbook.sources.tables import read_table, read_tables


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays that violate the range constraints on age, length of stay and charges."""
    return checks.check_ranges(read_table(spark, data_dir, "discharges"))


def check_stay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays whose dates conflict with each other, the length of stay or the load time."""
    return checks.check_consistency(read_table(spark, data_dir, "discharges"))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and maximum length violations per column."""
    return checks.check_columns(_read_warehouse_tables(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in primary and unique keys."""
    return checks.check_unique_keys(_read_warehouse_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities and stays that reference a nonexistent county, facility or payer."""
    return checks.check_foreign_keys(_read_warehouse_tables(spark, data_dir))


def qa_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the staging and fact tables."""
    return health.row_counts(
        *read_tables(spark, data_dir, "stg_discharges", "discharges")
    )


def qa_unknown_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with an Unknown gender, race or payer, or a missing diagnosis."""
    return health.unknown_counts(read_table(spark, data_dir, "discharges"))


def qa_facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows that have no facility or use the fallback facility."""
    return health.facility_coverage(
        *read_tables(spark, data_dir, "discharges", "facilities")
    )


def qa_top_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counties by admissions per hospital."""
    return geography.top_burden(
        *read_tables(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns per batch: missing, padded, distinct, longest and most common values."""
    return staging_reports.profile_columns(
        read_table(spark, data_dir, "stg_discharges")
    )


def cleaning_loss_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and values lost in cleaning, per source facility and field."""
    return staging_reports.cleaning_loss_by_facility(
        read_table(spark, data_dir, "stg_discharges")
    )


def reconcile_staging_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact by source ID, flagging stays that an append would duplicate."""
    tables = read_tables(spark, data_dir, "stg_discharges", "discharges")
    return staging_reports.reconcile_with_fact(*tables)


def race_rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that would be relabeled by switching from the default to extended race rules."""
    return staging_reports.race_rule_change_impact(
        read_table(spark, data_dir, "stg_discharges")
    )


def unknown_value_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the bias in each county's shares from unknown gender, race and payer."""
    return demographics.unknown_value_bias(
        *read_tables(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% sample of each hospital's stays for chart audits, with weights."""
    stays = read_table(spark, data_dir, "discharges").select(
        "discharge_id", "facility_id"
    )
    return stratified_sample(
        stays, "facility_id", "discharge_id", one_in=50
    ).selectExpr(
        *stays.columns,
        "stratum_size AS facility_stays",
        "stratum_size / drawn AS sample_weight"
    )


def _read_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
