"""Clean raw rows and load them into the warehouse.

A load publishes twice: first the dimensions, then the stays. If it has a `load_id`, each step is
recorded in the release that publishes it. A rerun then skips completed steps, so the load can be
resumed after an interruption at any point without duplicating a stay or changing an id.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardbook.analytics.geography import top_counties_by_burden
from wardbook.dimensions.counties import count_raw_sources, upsert_counties
from wardbook.dimensions.facilities import resolve_facility, upsert_facilities
from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.pinning import checkpoint
from wardbook.plans.audit import audit, require_not_null
from wardbook.plans.fact_steps import (
    stage_new_stays,
    stage_repairs,
    with_age_group_column,
)
from wardbook.quality.health import health_report, health_totals
from wardbook.schemas import BIGINT, FACT_TABLE, TEXT
from wardbook.sources.stored import StoredTable
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.cleaning import clean_rows
from wardbook.vocabulary import PAYER_RULES, RACE_RULES, LabelRules

HEALTH_TABLE = "qa_health"
BURDEN_TABLE = "qa_top_burden"
HISTORY_TABLE = "facility_history"

_LOAD_ID = StructField("load_id", TEXT)
_HISTORY = StructType([_LOAD_ID]).add("facility_id", BIGINT).add("county_code", TEXT)


@dataclass(frozen=True)
class Load:
    """A single load of staging rows into a warehouse.

    New stays are always audited. Auditing dimensions is opt-in, since externally created ones may
    have pre-existing violations. Each stay records the `load_id` and its source file and line.
    """

    warehouse: Warehouse
    staging: DataFrame
    run_time: datetime
    load_id: str | None = None
    audits_dimensions: bool = False
    race_rules: LabelRules = RACE_RULES
    payer_rules: LabelRules = PAYER_RULES

    def run(self) -> DataFrame:
        """Upsert the dimensions, append one cleaned stay per row, and repair existing stays.

        Returns the stays appended by this run.
        """
        warehouse = self.warehouse
        if self.load_id in warehouse.note(FACT_TABLE, "loads", []):
            return warehouse.read(FACT_TABLE).limit(0)
        fact = self._with_origin_columns(
            with_age_group_column(warehouse.table(FACT_TABLE))
        )
        tasks = {
            "dimensions": self._senders_with_dimensions,
            "cleaning": partial(
                clean_rows, self.staging, self.race_rules, self.payer_rules
            ),
            "repairs": partial(stage_repairs, warehouse, fact, self.run_time),
        }
        source_counts, cleaned_df, (repaired, unchanged) = run_concurrently(
            warehouse.spark, tasks
        ).values()
        stays = resolve_facility(
            cleaned_df, warehouse.read("facilities"), source_counts
        )
        new_stays = stage_new_stays(
            warehouse, fact, self._stamped(stays), self.run_time
        )
        audit(warehouse, {FACT_TABLE: new_stays.table})
        metadata = {FACT_TABLE: new_stays.notes | self._record(FACT_TABLE)}
        warehouse.publish(
            {FACT_TABLE: unchanged + repaired + new_stays.table}, metadata
        )
        return new_stays.table.read()

    def senders(self) -> DataFrame:
        return checkpoint(count_raw_sources(self.staging))

    def upsert_dimensions(self, source_counts: DataFrame) -> DataFrame:
        """Upsert and publish counties and facilities. Returns the facilities with their `outcome`."""
        warehouse = self.warehouse
        counties = stage_counties(warehouse, source_counts, self.run_time).without(
            "outcome"
        )
        upserted_df = upsert_facilities(
            warehouse.read("facilities"), source_counts, counties.read(), self.run_time
        )
        facilities = warehouse.stage("facilities", self._stamped(upserted_df)).without(
            "load_id"
        )
        staged = {"counties": counties, "facilities": facilities.without("outcome")}
        if self.audits_dimensions:
            audit(warehouse, staged)
        if self.load_id is not None:
            snapshot = StoredTable(warehouse.spark, _HISTORY, facilities.paths)
            staged[HISTORY_TABLE] = warehouse.extended(HISTORY_TABLE, snapshot)
        warehouse.publish(staged, notes={"facilities": self._record("facilities")})
        return facilities.read()

    def _senders_with_dimensions(self) -> DataFrame:
        """Upsert the dimensions unless a previous attempt did, and return the source counts."""
        source_counts = self.senders()
        if self.load_id not in self.warehouse.note("facilities", "loads", []):
            self.upsert_dimensions(source_counts)
        return source_counts

    def _with_origin_columns(self, fact: StoredTable) -> StoredTable:
        lineage_fields = [
            field
            for field in self.staging.schema
            if field.name in ("file_name", "line_no")
        ]
        for field in reversed(
            lineage_fields if self.load_id is None else [_LOAD_ID, *lineage_fields]
        ):
            fact = fact.with_column(field, after="source_row_id")
        return fact

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("load_id", F.lit(self.load_id).cast(TEXT))

    def _record(self, table_name: str) -> dict:
        if self.load_id is None:
            return {}
        return {"loads": [*self.warehouse.note(table_name, "loads", []), self.load_id]}


def clean_and_load(
    warehouse: Warehouse,
    staging: DataFrame,
    run_time: datetime,
    load_id: str | None = None,
) -> None:
    """Load all staging rows, including duplicates and resubmissions, and publish health checks."""
    Load(warehouse, staging, run_time, load_id).run()
    publish_health_report(warehouse, staging)


def load_batches(warehouse: Warehouse, staging: DataFrame, run_time: datetime) -> None:
    """Load each `batch_no` in order, resuming where a previous run stopped."""
    for load in batch_loads(warehouse, staging, run_time):
        load.run()
    publish_health_report(warehouse, staging)


def batch_loads(
    warehouse: Warehouse, staging: DataFrame, run_time: datetime
) -> list[Load]:
    """Build one load per `batch_no` in ascending order, using the batch number as the load id.

    Raises if any row has no `batch_no`.
    """
    require_not_null(staging, "batch_no")
    batch_numbers = sorted(
        row[0] for row in staging.select("batch_no").distinct().collect()
    )
    return [
        Load(
            warehouse,
            staging.filter(F.col("batch_no") == batch_no),
            run_time,
            str(batch_no),
        )
        for batch_no in batch_numbers
    ]


def stage_counties(
    warehouse: Warehouse, source_counts: DataFrame, run_time: datetime
) -> StoredTable:
    upserted_df = upsert_counties(warehouse.read("counties"), source_counts, run_time)
    return warehouse.stage("counties", upserted_df)


def publish_health_report(warehouse: Warehouse, staging: DataFrame) -> None:
    """Publish the health checks and the top counties by burden, scanning the fact table once."""
    stays, facilities, counties = map(
        warehouse.read, (FACT_TABLE, "facilities", "counties")
    )
    totals = checkpoint(health_totals(stays))
    reports = {
        HEALTH_TABLE: health_report(staging, totals, facilities),
        BURDEN_TABLE: top_counties_by_burden(totals, facilities, counties),
    }
    warehouse.publish(warehouse.stage_all(**reports))


def summarise_loads(warehouse: Warehouse) -> DataFrame:
    """Return stay counts and charges per load and facility, with its load-time and current county."""
    history = warehouse.table_or_empty(HISTORY_TABLE, _HISTORY).read()
    counties_at_load = history.withColumnRenamed("county_code", "county_code_then")
    facilities = warehouse.read("facilities")
    counties = warehouse.read("counties").select(
        fold("county_code").alias("code_key"), "county_name"
    )
    return (
        warehouse.table(FACT_TABLE)
        .with_column(_LOAD_ID, after="source_row_id")
        .read()
        .filter("load_id IS NOT NULL")
        .groupBy("load_id", "facility_id")
        .agg(*alias_columns(stays=F.count("*"), total_charges=F.sum("total_charges")))
        .join(counties_at_load, ["load_id", "facility_id"], "left")
        .join(facilities, "facility_id")
        .join(counties, fold("county_code") == F.col("code_key"), "left")
        .select(
            "load_id",
            "facility_name",
            "stays",
            "total_charges",
            "county_code_then",
            "county_code",
            "county_name",
        )
    )
