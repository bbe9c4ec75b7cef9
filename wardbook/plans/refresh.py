"""End-to-end full refresh, from raw rows to dashboard extracts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardbook.operators.concurrency import run_concurrently
from wardbook.plans.audit import audit
from wardbook.plans.dashboard import export_extracts, stage_extracts
from wardbook.plans.load import Load, publish_health_report
from wardbook.plans.setup import create_warehouse
from wardbook.sources.warehouse import Warehouse


def full_refresh(
    staging: DataFrame,
    warehouse_dir: str,
    run_time: datetime,
    file_format: str = "parquet",
) -> Warehouse:
    """Rebuild a warehouse from staging rows alone, and publish its health checks and extracts.

    Everything is staged and audited first, then published in one atomic release. A refresh that is
    interrupted or fails validation leaves the existing tables unchanged and is safe to rerun.
    """
    warehouse = Warehouse(staging.sparkSession, warehouse_dir)
    with warehouse.all_at_once():
        create_warehouse(warehouse, run_time)
        Load(warehouse, staging, run_time).run()
        dimensions = {
            name: warehouse.table(name) for name in ("counties", "facilities")
        }
        tasks = {
            "audit": partial(audit, warehouse, dimensions),
            "health": partial(publish_health_report, warehouse, staging),
            "extracts": partial(stage_extracts, warehouse, file_format),
        }
        warehouse.publish(run_concurrently(warehouse.spark, tasks)["extracts"])
    export_extracts(warehouse)
    return warehouse
