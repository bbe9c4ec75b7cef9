"""Fact table steps shared by batch and streaming jobs. They stage files but do not publish them."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardbook.facts.ids import max_discharge_id, with_unique_ids
from wardbook.facts.repair import find_invalid_stays, null_impossible_values
from wardbook.operators.lookup import lookup
from wardbook.plans.audit import get_table_rules
from wardbook.quality.checks import with_failed_rules
from wardbook.schemas import FACT_TABLE, TEXT
from wardbook.sources.stored import StoredTable
from wardbook.sources.warehouse import Warehouse

UNMATCHED_TABLE = "unmatched_corrections"
VIOLATIONS_TABLE = "rule_breaches"


@dataclass(frozen=True)
class NewStays:
    """Newly staged stays and the highest id assigned so far."""

    table: StoredTable
    last_id: int

    @property
    def notes(self) -> dict[str, int]:
        """Metadata to publish with the fact table, so the next job needn't scan for the max id."""
        return {"last_id": self.last_id}


def with_age_group_column(fact: StoredTable) -> StoredTable:
    return fact.with_column(StructField("age_group", TEXT), after="age")


def stage_new_stays(
    warehouse: Warehouse, fact: StoredTable, stays: DataFrame, run_time: datetime
) -> NewStays:
    """Assign ids and `created_at` to new stays, and stage them with the fact table's schema."""
    last_id = warehouse.note(FACT_TABLE, "last_id")
    if last_id is None:
        last_id = max_discharge_id(fact.read())
    stays = with_unique_ids(stays, last_id).withColumn("created_at", F.lit(run_time))
    observation = Observation()
    stays = stays.to(fact.schema).observe(
        observation, F.max("discharge_id").alias("last_id")
    )
    return NewStays(
        warehouse.stage(FACT_TABLE, stays), observation.get.get("last_id") or last_id
    )


def stage_replacement(
    warehouse: Warehouse,
    table: StoredTable,
    affected: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    name: str = FACT_TABLE,
) -> tuple[StoredTable, StoredTable]:
    """Apply `change` to the year partitions that contain `affected` rows, and stage the result.

    Returns the (rewritten, unchanged) partitions. If `change` moves a stay's date to another year,
    the stay is written to that year's partition.
    """
    to_rewrite, unchanged = table.split_by_year(affected)
    updated_df = change(to_rewrite.read())
    if not to_rewrite.paths:
        return replace(to_rewrite, schema=updated_df.schema.toNullable()), unchanged
    return warehouse.stage(name, updated_df), unchanged


def stage_repairs(
    warehouse: Warehouse, fact: StoredTable, run_time: datetime
) -> tuple[StoredTable, StoredTable]:
    """Set out-of-range values to null, and stage the affected year partitions with `values_nulled`.

    Returns the (repaired, unchanged) partitions.
    """
    repair = partial(null_impossible_values, run_time=run_time)
    return stage_replacement(warehouse, fact, find_invalid_stays(fact.read()), repair)


def stage_violations(
    warehouse: Warehouse, written_stays: DataFrame, written_by: str
) -> StoredTable:
    """Append newly written stays' rule violations to the report, without rejecting any stay."""
    validated_df = with_failed_rules(
        written_stays,
        warehouse.read("facilities"),
        get_table_rules(warehouse, FACT_TABLE),
    )
    violations_df = validated_df.filter("failed_rules IS NOT NULL").select(
        F.lit(written_by).alias("written_by"),
        "discharge_id",
        "facility_id",
        "source_row_id",
        "primary_diagnosis",
        "failed_rules",
    )
    return warehouse.extended(
        VIOLATIONS_TABLE, warehouse.stage(VIOLATIONS_TABLE, violations_df)
    )


def stage_set_aside(warehouse: Warehouse, name: str, rows: DataFrame) -> StoredTable:
    """Stage an append of only the rows not already in the table, so reruns are idempotent."""
    if name in warehouse:
        existing_df = warehouse.read(name).to(rows.schema.toNullable()).distinct()
        rows = lookup(rows, existing_df, rows.columns, "anti", match_nulls=True)
    return warehouse.extended(name, warehouse.stage(name, rows))
