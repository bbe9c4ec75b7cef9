"""Readers for input tables, stored in a warehouse or as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.schemas import SCHEMAS
from wardbook.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if name in warehouse:
        return warehouse.read(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
