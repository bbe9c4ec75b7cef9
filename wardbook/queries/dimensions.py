"""Queries that build, match and maintain the county, facility and payer dimensions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardbook.dimensions import (
    counties,
    duplicates,
    facilities,
    mergers,
    payers,
    systems,
)
from wardbook.dimensions.key_changes import COUNTY_KEY, FACILITY_KEY
from wardbook.operators.pinning import checkpoint
from wardbook.plans import dimension_upkeep, load, setup
from wardbook.queries.trial import (
    RUN_TIME,
    DISCHARGE_LOCATION_TABLES,
    create_trial_warehouse,
)
from wardbook.sources.tables import read_table, read_tables

_CODE_AND_NAME_COLUMNS = {
    "counties": ("county_code", "county_name"),
    "facilities": ("facility_code", "facility_name"),
    "payers": ("payer_code", "display_name"),
}


def seed_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed missing fallback rows and standard payers, and return all three dimensions."""
    seeded = setup.seed_dimensions(
        create_trial_warehouse(spark, data_dir, *_CODE_AND_NAME_COLUMNS), RUN_TIME
    )
    member_dfs = (
        seeded[table].selectExpr(f"'{table}'", code_column, name_column, "is_new")
        for table, (code_column, name_column) in _CODE_AND_NAME_COLUMNS.items()
    )
    return reduce(DataFrame.union, member_dfs).toDF(
        "table_name", "member_code", "member_name", "is_new"
    )


def derive_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct counties in staging, deriving missing codes from county names."""
    return counties.derive_counties(_count_staged_counties(spark, data_dir))


def upsert_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged counties into the county dimension, keeping codes and names unique."""
    warehouse = create_trial_warehouse(spark, data_dir, "counties")
    staged = load.stage_counties(
        warehouse, _count_staged_counties(spark, data_dir), RUN_TIME
    )
    warehouse.publish({"counties": staged.without("outcome")})
    return staged.read()


def map_facility_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged hospital to its reported counties by code or name, defaulting to Unknown."""
    staging, existing_counties = read_tables(
        spark, data_dir, "stg_discharges", "counties"
    )
    source_counts = checkpoint(counties.count_raw_sources(staging))
    upserted = checkpoint(
        counties.upsert_counties(existing_counties, source_counts, RUN_TIME)
    )
    return facilities.map_facility_county(source_counts, upserted)


def upsert_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged hospitals into the facility dimension; existing names keep their ids."""
    warehouse = create_trial_warehouse(spark, data_dir, "counties", "facilities")
    job = load.Load(warehouse, read_table(spark, data_dir, "stg_discharges"), RUN_TIME)
    return job.upsert_dimensions(job.senders())


def build_payer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from raw payer labels to codes using fixed rules, defaulting to Other."""
    return payers.build_payer_map(read_table(spark, data_dir, "stg_discharges"))


def resolve_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match staging rows to facilities by name, then ignoring spaces, else use the fallback."""
    tables = read_tables(spark, data_dir, "stg_discharges", "facilities")
    resolved = facilities.resolve_facility(*tables)
    return resolved.select(
        "source_row_id", "facility_name_raw", "facility_id", "match_tier"
    )


def dedupe_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's canonical id: the lowest in its county within name edit distance 2."""
    return duplicates.dedupe_facilities(read_table(spark, data_dir, "facilities"))


def cluster_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into connected components of near-duplicate names."""
    return duplicates.cluster_facilities(read_table(spark, data_dir, "facilities"))


def group_campuses_into_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campuses and abbreviated, misspelled or renamed hospitals into hospital systems."""
    return systems.group_into_systems(read_table(spark, data_dir, "facilities"))


def resolve_facility_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merger chain to its surviving facility, with admissions per merged system."""
    tables = read_tables(
        spark, data_dir, "facility_changes", "facilities", "discharges"
    )
    return mergers.resolve_mergers(*tables)


def cascade_facility_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply facility id changes, cascade them to discharges and return the old and new ids."""
    warehouse = create_trial_warehouse(spark, data_dir, "facilities", "discharges")
    changes = read_table(spark, data_dir, "facility_changes")
    rekeyed = dimension_upkeep.cascade_rekey(warehouse, changes, FACILITY_KEY)
    row_ids = {"facilities": "old_facility_id", "discharges": "discharge_id"}
    return _union_tables_with_keys(
        rekeyed, row_ids, "row_id", "old_facility_id", "facility_id"
    )


def cascade_county_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply county code changes, cascade them to facilities and return the old and new codes."""
    warehouse = create_trial_warehouse(spark, data_dir, "counties", "facilities")
    changes = read_table(spark, data_dir, "county_changes")
    rekeyed = dimension_upkeep.cascade_rekey(warehouse, changes, COUNTY_KEY)
    row_keys = {"counties": "old_county_code", "facilities": "string(facility_id)"}
    return _union_tables_with_keys(
        rekeyed, row_keys, "row_key", "old_county_code", "county_code"
    )


def restrict_dimension_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each facility or county delete request; referenced rows are kept."""
    changes = {
        FACILITY_KEY: read_table(spark, data_dir, "facility_changes"),
        COUNTY_KEY: read_table(spark, data_dir, "county_changes"),
    }
    warehouse = create_trial_warehouse(spark, data_dir, *DISCHARGE_LOCATION_TABLES)
    outcomes = dimension_upkeep.delete_unreferenced(warehouse, changes)
    change_ids = dict.fromkeys(outcomes, "change_id")
    return _union_tables_with_keys(
        outcomes, change_ids, "change_id", "outcome", "referring_rows"
    )


def _count_staged_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_table(spark, data_dir, "stg_discharges")
    return counties.count_raw_sources(staging, counties.COUNTY_COLUMNS)


def _union_tables_with_keys(
    tables: dict[str, DataFrame],
    key_exprs: dict[str, str],
    key_alias: str,
    *columns: str,
) -> DataFrame:
    """Union the tables, tagging each row with its source table name and row key."""
    tagged_dfs = (
        df.selectExpr(
            f"'{name}' AS table_name", f"{key_exprs[name]} AS {key_alias}", *columns
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
