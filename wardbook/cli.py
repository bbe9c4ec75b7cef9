"""Clean, store and analyse hospital discharge records with Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics.filters import ALL_STAYS, FilterPreset
from wardbook.dimensions.key_changes import COUNTY_KEY, FACILITY_KEY
from wardbook.plans import (
    dashboard,
    deliver,
    dimension_upkeep,
    fact_upkeep,
    ingest,
    load,
    publish,
    refresh,
    setup,
)
from wardbook.queries.catalog import get_all_queries
from wardbook.schemas import SCHEMAS
from wardbook.session import build_session
from wardbook.sources.deliveries import read_numbered_lines
from wardbook.sources.warehouse import Warehouse
from wardbook.streaming import stays, summaries
from wardbook.streaming.feed import read_parquet_stream

Arguments = argparse.Namespace

_FORMATS = ("parquet", "csv")
_DIMENSIONS = {
    "facilities": (FACILITY_KEY, "facility_changes"),
    "counties": (COUNTY_KEY, "county_changes"),
}
_STREAMS = {
    "load": (stays.start_loading, "stg_discharges"),
    "submissions": (stays.start_tracking_submissions, "stg_discharges"),
    "corrections": (stays.start_correcting, "discharge_corrections"),
    "county-burden": (summaries.start_county_burden, "stg_discharges"),
    "diagnosis-ranking": (summaries.start_diagnosis_ranking, "stg_discharges"),
    "weekly-admissions": (summaries.start_weekly_admissions, "stg_discharges"),
    "quality": (summaries.start_quality_monitor, "stg_discharges"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    if arguments.command == "query":
        _query(spark, arguments)
    else:
        arguments.job(Warehouse(spark, arguments.warehouse), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    parser.set_defaults(run_time=datetime.now(timezone.utc))
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    subparsers.add_parser("list", help="List the queries and what each returns.")
    query_parser = subparsers.add_parser("query", help=_query.__doc__)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="a folder of Parquet tables, or a warehouse"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )

    def add_job(
        name: str, handler: Callable[[Warehouse, Arguments], None]
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.add_argument("warehouse", help="the warehouse folder")
        job_parser.set_defaults(job=handler)
        return job_parser

    add_job("create", _create)
    add_job("adopt", _adopt).add_argument("data_dir")
    add_job("tables", _tables)
    add_job("show", _show).add_argument("table")
    for job_parser in (add_job("ingest", _ingest), add_job("refresh", _refresh)):
        job_parser.add_argument("delivery", help="a folder of delivered files")
        job_parser.add_argument("--format", choices=_FORMATS, default="csv")
    add_job("load", _load).add_argument(
        "--load-id", help="a name that makes the load safe to rerun"
    )
    add_job("deliver", _deliver).add_argument(
        "delivery", help="a folder of delivered CSV files"
    )
    for job_parser in (
        add_job("load-batches", _load_batches),
        add_job("upsert", _upsert),
    ):
        job_parser.add_argument(
            "staging", nargs="?", help="Parquet rows; by default those ingested"
        )
    add_job("correct", _correct).add_argument("corrections", help="Parquet corrections")
    add_job("tidy", _tidy)
    for job_parser in (add_job("rekey", _rekey), add_job("delete", _delete)):
        job_parser.add_argument("dimension", choices=_DIMENSIONS)
        job_parser.add_argument("requests", help="Parquet change requests")
    publish_parser = add_job("publish", _publish)
    publish_parser.add_argument("--format", choices=_FORMATS, default="parquet")
    publish_parser.add_argument(
        "--selection", default=ALL_STAYS.name, help="a name for the filters"
    )
    publish_parser.add_argument(
        "--gender", action="append", help="may be given several times"
    )
    publish_parser.add_argument(
        "--race", action="append", help="may be given several times"
    )
    publish_parser.add_argument(
        "--year", action="append", type=int, help="may be given several times"
    )
    publish_parser.add_argument(
        "--start", type=date.fromisoformat, help="the first admission date"
    )
    publish_parser.add_argument(
        "--end", type=date.fromisoformat, help="the last admission date"
    )
    add_job("compact", _compact).add_argument("table")
    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("feed", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when up to date"
    )
    return parser


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a read-only query on a folder of Parquet tables or on a warehouse."""
    result = get_all_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(50, truncate=40)


def _create(warehouse: Warehouse, arguments: Arguments) -> None:
    """Create the four tables from scratch, seeding only the standard payers."""
    setup.create_warehouse(warehouse, arguments.run_time)


def _adopt(warehouse: Warehouse, arguments: Arguments) -> None:
    """Register the existing tables in a data folder without copying them."""
    setup.adopt_tables(warehouse, arguments.data_dir)


def _tables(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the published tables and their file paths."""
    for name in warehouse.table_names():
        table = warehouse.table(name)
        print(
            name,
            *table.paths,
            *(f"{path} (revision)" for path in table.revisions),
            sep="\n  ",
        )


def _show(warehouse: Warehouse, arguments: Arguments) -> None:
    """Show the first rows of a published table."""
    warehouse.read(arguments.table).show(50, truncate=40)


def _ingest(warehouse: Warehouse, arguments: Arguments) -> None:
    """Ingest a delivery into the staging table, quarantining malformed lines."""
    ingest.ingest_folder(
        warehouse, arguments.delivery, arguments.run_time, arguments.format
    )


def _deliver(warehouse: Warehouse, arguments: Arguments) -> None:
    """Read, clean and load the CSV files that the warehouse hasn't loaded yet."""
    lines = read_numbered_lines(warehouse.spark, arguments.delivery)
    deliver.load_delivered_files(warehouse, lines, arguments.run_time)
    _show_health(warehouse)


def _refresh(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a full refresh of the warehouse and the dashboard extracts from a single delivery."""
    _ingest(warehouse, arguments)
    staging = warehouse.read(ingest.STAGING_TABLE)
    _show_health(refresh.full_refresh(staging, warehouse.root, arguments.run_time))


def _load(warehouse: Warehouse, arguments: Arguments) -> None:
    """Clean the staging table and append it to the fact table."""
    staging = warehouse.read(ingest.STAGING_TABLE)
    load.clean_and_load(warehouse, staging, arguments.run_time, arguments.load_id)
    _show_health(warehouse)


def _load_batches(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load batches in order, skipping those already loaded."""
    load.load_batches(
        warehouse, _read_staging(warehouse, arguments), arguments.run_time
    )
    _show_health(warehouse)


def _upsert(warehouse: Warehouse, arguments: Arguments) -> None:
    """Upsert raw rows by source id, so that resubmitted stays update the existing rows."""
    fact_upkeep.upsert_by_source_id(
        warehouse, _read_staging(warehouse, arguments), arguments.run_time
    )


def _correct(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge corrections into the fact table."""
    corrections = _read(warehouse, "discharge_corrections", arguments.corrections)
    fact_upkeep.merge_corrections(warehouse, corrections, arguments.run_time)


def _tidy(warehouse: Warehouse, arguments: Arguments) -> None:
    """Bring adopted tables up to standard: seed, remove copies, backfill, repair, quarantine."""
    setup.seed_dimensions(warehouse, arguments.run_time)
    fact_upkeep.deduplicate_reloaded_stays(warehouse)
    fact_upkeep.backfill_age_group(warehouse)
    fact_upkeep.repair_out_of_range(warehouse, arguments.run_time)
    fact_upkeep.validate_and_publish(warehouse)


def _rekey(warehouse: Warehouse, arguments: Arguments) -> None:
    """Apply rekey requests to a dimension and cascade the changes to its child table."""
    key, table = _DIMENSIONS[arguments.dimension]
    dimension_upkeep.cascade_rekey(
        warehouse, _read(warehouse, table, arguments.requests), key
    )


def _delete(warehouse: Warehouse, arguments: Arguments) -> None:
    """Apply delete requests to a dimension, skipping rows that are still referenced."""
    key, table = _DIMENSIONS[arguments.dimension]
    requests = {key: _read(warehouse, table, arguments.requests)}
    outcomes = dimension_upkeep.delete_unreferenced(warehouse, requests)[key.table]
    outcomes.groupBy("outcome").count().show()


def _publish(warehouse: Warehouse, arguments: Arguments) -> None:
    """Publish the five extracts, of all stays or of a selection, under dashboard/<selection>."""
    filters = (
        arguments.gender,
        arguments.race,
        arguments.year,
        arguments.start,
        arguments.end,
    )
    preset = FilterPreset(arguments.selection, *filters)
    dashboard.publish_extracts(warehouse, arguments.format, preset)


def _compact(warehouse: Warehouse, arguments: Arguments) -> None:
    """Compact a table after many small writes; the fact table is sorted for dashboard filters."""
    publish.compact(warehouse, arguments.table)


def _stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Update a table from a stream of incoming files, resuming from the last checkpoint."""
    start_stream, table = _STREAMS[arguments.name]
    source_stream = read_parquet_stream(warehouse.spark, arguments.feed, table)
    start_stream(source_stream, warehouse, arguments.every).awaitTermination()


def _show_health(warehouse: Warehouse) -> None:
    for table in (load.HEALTH_TABLE, load.BURDEN_TABLE):
        warehouse.read(table).show(truncate=40)


def _read_staging(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    if arguments.staging:
        return _read(warehouse, ingest.STAGING_TABLE, arguments.staging)
    return warehouse.read(ingest.STAGING_TABLE)


def _read(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(SCHEMAS[table]).parquet(path)
