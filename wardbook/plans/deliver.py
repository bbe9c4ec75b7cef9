"""Load delivered CSV files into the fact table in one job, with line-level reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import ConstraintViolation
from wardbook.operators.lookup import lookup
from wardbook.plans.ingest import QUARANTINE_TABLE, STAGING_TABLE, ingest_lines
from wardbook.plans.load import Load, publish_health_report
from wardbook.schemas import FACT_TABLE
from wardbook.sources.warehouse import Warehouse

FILES_TABLE = "loaded_files"
REJECTS_TABLE = "rejected_lines"


def load_delivered_files(
    warehouse: Warehouse, lines: DataFrame, run_time: datetime
) -> None:
    """Parse, clean and load all files that have not been loaded yet, as one batch.

    `lines` is the output of `read_numbered_lines`. Each parseable line becomes a stay that keeps
    its file name and line number; the rest are appended to the rejects table. Everything is
    published in one atomic release, so retried or accidentally resent files are never loaded twice.
    """
    if FILES_TABLE in warehouse:
        lines = lookup(
            lines, warehouse.read(FILES_TABLE).select("file_name"), "file_name", "anti"
        )
        if lines.isEmpty():
            return
    with warehouse.all_at_once():
        file_names = ingest_lines(warehouse, lines, run_time).select("file_name")
        loaded_files = file_names.union(
            lines.filter("line_no = 1").select("file_name")
        ).distinct()
        staging = warehouse.read(STAGING_TABLE)
        batch_no = warehouse.note(STAGING_TABLE, "batch_no")
        appended_count = Load(warehouse, staging, run_time, str(batch_no)).run().count()
        if appended_count != (staging_count := staging.count()):
            raise ConstraintViolation(
                f"{staging_count} readable lines gave {appended_count} stays"
            )
        publish_health_report(warehouse, staging)
        loaded_at = F.lit(run_time).alias("loaded_at")
        to_append = {
            FILES_TABLE: warehouse.stage(
                FILES_TABLE, loaded_files.select("*", loaded_at)
            ),
            REJECTS_TABLE: warehouse.table(QUARANTINE_TABLE),
        }
        warehouse.publish(
            {name: warehouse.extended(name, table) for name, table in to_append.items()}
        )


def reconcile_loaded_lines(warehouse: Warehouse) -> DataFrame:
    """Return every loaded non-header line with its `line_status` and resulting stay, if any."""
    facilities = warehouse.read("facilities").select(
        "facility_id", "facility_name", "county_code"
    )
    stays = lookup(
        warehouse.read(FACT_TABLE).filter("file_name IS NOT NULL"),
        facilities,
        "facility_id",
    )
    accepted_df = stays.withColumn("line_status", F.lit("ok"))
    return accepted_df.unionByName(
        warehouse.read(REJECTS_TABLE), allowMissingColumns=True
    )
