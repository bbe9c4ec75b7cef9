"""Create a warehouse or initialise one from existing tables."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import RULES
from wardbook.dimensions.seeds import seed_counties, seed_facilities, seed_payers
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.literals import empty_table
from wardbook.plans.audit import get_table_rules
from wardbook.schemas import FACT_TABLE, SCHEMAS, WAREHOUSE_TABLES, YEAR_COLUMN
from wardbook.sources.files import HadoopDirectory
from wardbook.sources.stored import StoredTable, with_admission_year
from wardbook.sources.tables import table_path
from wardbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SEEDERS = {
    "counties": seed_counties,
    "facilities": seed_facilities,
    "payers": seed_payers,
}


def create_warehouse(warehouse: Warehouse, run_time: datetime) -> None:
    """Drop and recreate the four tables, record their constraints and seed the standard payers.

    Existing data files are not deleted, so earlier releases remain readable.
    """
    spark = warehouse.spark
    existing = [name for name in WAREHOUSE_TABLES if name in warehouse]
    run_concurrently(
        spark, {name: partial(_log_drop, warehouse, name) for name in existing}
    )
    tables = {name: empty_table(spark, SCHEMAS[name]) for name in WAREHOUSE_TABLES}
    tables["payers"] = seed_payers(tables["payers"], run_time).drop("is_new")
    warehouse.publish(
        warehouse.stage_all(**tables),
        notes={name: {"rules": asdict(RULES[name])} for name in WAREHOUSE_TABLES},
        drop=WAREHOUSE_TABLES,
    )


def _log_drop(warehouse: Warehouse, name: str) -> None:
    try:
        row_count = warehouse.read(name).count()
    except AnalysisException:
        logger.warning("dropping %s, whose files are gone", name)
    else:
        logger.info(
            "dropping %s; release %d keeps its %d rows",
            name,
            warehouse.release,
            row_count,
        )


def adopt_tables(
    warehouse: Warehouse, data_dir: str, table_names: Sequence[str] = WAREHOUSE_TABLES
) -> None:
    """Publish the tables found in `data_dir` in place. Their files are never modified."""
    source = Warehouse(warehouse.spark, data_dir)
    paths = {name: table_path(source.root, name) for name in table_names}
    tasks = {
        name: partial(_adopt_table, warehouse, name, path)
        for name, path in paths.items()
        if source.folder.has(path)
    }
    tables = run_concurrently(warehouse.spark, tasks)
    tables |= {name: source.table(name) for name in table_names if name in source}
    warehouse.publish(tables, drop=tables)


def _adopt_table(warehouse: Warehouse, name: str, path: str) -> StoredTable:
    """Build a `StoredTable` from the on-disk schema, so that added columns survive a rewrite.

    A fact table already partitioned by year keeps its partitions. Otherwise it is partitioned on
    its first amendment.
    """
    df = warehouse.spark.read.parquet(path)
    year_partitions = (
        HadoopDirectory(warehouse.spark, path).matching(f"{YEAR_COLUMN}=*")
        if name == FACT_TABLE
        else []
    )
    declared_columns = [
        column for column in SCHEMAS[name].names if column in df.columns
    ]
    if [
        column for column in df.columns if column in declared_columns
    ] != declared_columns:
        df = df.select(*declared_columns, *df.drop(*declared_columns).columns)
    if name == FACT_TABLE:
        df = with_admission_year(df)
    return StoredTable(warehouse.spark, df.schema, tuple(year_partitions or [path]))


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each warehouse column's position, data type, required flag and table row count."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(name).drop(YEAR_COLUMN)
        required = get_table_rules(warehouse, name).required
        column_structs = ", ".join(
            f"('{name}', '{column}', {position}, '{dtype}', {column in required})"
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        return (
            df.groupBy()
            .count()
            .select(F.expr(f"inline(array({column_structs}))"), "count")
        )

    return reduce(DataFrame.union, map(describe_table, WAREHOUSE_TABLES)).toDF(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        "is_required",
        "row_count",
    )


def seed_dimensions(warehouse: Warehouse, run_time: datetime) -> dict[str, DataFrame]:
    """Insert missing fallback rows and standard payers, and return the dimensions with `is_new`."""

    def seed(name: str) -> StoredTable:
        return warehouse.stage(name, _SEEDERS[name](warehouse.read(name), run_time))

    seeded = run_concurrently(
        warehouse.spark, {name: partial(seed, name) for name in _SEEDERS}
    )
    warehouse.publish({name: table.without("is_new") for name, table in seeded.items()})
    return {name: table.read() for name, table in seeded.items()}
