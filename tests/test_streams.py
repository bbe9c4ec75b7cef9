"""Test streaming queries with out-of-order input, multiple micro-batches and injected failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_reference_sql, assert_tables_equal, connect
from tests.made_up import (
    NOW,
    arrow_table,
    generate_edge_case_tables,
    collect_sorted_rows,
    create_test_warehouse,
)
from wardbook.facts.amendments import CORRECTED_COLUMNS
from wardbook.plans.fact_steps import VIOLATIONS_TABLE, UNMATCHED_TABLE
from wardbook.plans.setup import adopt_tables
from wardbook.queries.catalog import load_sql_definition
from wardbook.sources.tables import table_path
from wardbook.sources.warehouse import Warehouse
from wardbook.streaming import stays, summaries
from wardbook.streaming.feed import read_parquet_stream

# SQL definition name -> (stream start function, output table that must match the SQL result).
STREAMS = {
    "streamed_stays": (stays.start_loading, "discharges"),
    "stream_latest_submissions": (
        stays.start_tracking_submissions,
        stays.SUBMISSIONS_TABLE,
    ),
    "stream_apply_corrections": (stays.start_correcting, "discharges"),
    "stream_county_burden": (summaries.start_county_burden, summaries.BURDEN_TABLE),
    "stream_diagnosis_ranking": (
        summaries.start_diagnosis_ranking,
        summaries.RANKING_TABLE,
    ),
    "stream_weekly_admissions": (
        summaries.start_weekly_admissions,
        summaries.WEEKLY_TABLE,
    ),
    "stream_quality_monitor": (
        summaries.start_quality_monitor,
        summaries.QUALITY_TABLE,
    ),
}


class FailsBeforePublish(Warehouse):
    def publish(self, *args, **kwargs):
        raise RuntimeError("stopped with the batch staged")


class FailsAfterPublish(Warehouse):
    def publish(self, *args, **kwargs):
        super().publish(*args, **kwargs)
        raise RuntimeError("stopped before Spark saved its progress")


def write_input_file(input_dir, name, rows, source="stg_discharges"):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table(source, rows), input_dir / f"{name}.parquet")


@pytest.mark.parametrize(
    "start", [stays.start_loading, summaries.start_weekly_admissions]
)
@pytest.mark.parametrize("surviving", [(), ("metadata",)])
def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, tmp_path, start, surviving
):
    warehouse = create_test_warehouse(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    write_input_file(input_dir, "first", [{"admission_date_raw": "2023-01-05"}])
    start(read_parquet_stream(spark, input_dir), warehouse).awaitTermination()

    def ignore_checkpoint_files(directory, names):
        return (
            set(names) - set(surviving)
            if Path(directory).parent.name == "_streams"
            else ()
        )

    restored_root = shutil.copytree(
        tmp_path / "warehouse", tmp_path / "restored", ignore=ignore_checkpoint_files
    )
    write_input_file(input_dir, "second", [{"admission_date_raw": "2023-02-05"}])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="does not fit"):
            start(
                read_parquet_stream(spark, input_dir), Warehouse(spark, restored_root)
            ).awaitTermination()


@pytest.mark.parametrize(
    ("start", "source", "kept"),
    [
        (stays.start_tracking_submissions, "stg_discharges", stays.SUBMISSIONS_TABLE),
        (stays.start_correcting, "discharge_corrections", "discharges"),
    ],
)
def test_small_batch_writes_only_changed_rows(spark, tmp_path, start, source, kept):
    rows = [
        {"discharge_id": n, "source_row_id": str(n), "correction_id": n}
        for n in range(3_000)
    ]
    warehouse = create_test_warehouse(spark, tmp_path, discharges=rows)
    input_dir = tmp_path / "inbox"
    updates = {
        "received_at": NOW,
        "corrected_at": NOW,
        "payer_raw": "new",
        "payer": "new",
    }
    rows_on_disk = []
    for name, batch in (
        ("all", rows),
        ("some", [row | updates for row in rows[::100]]),
    ):
        write_input_file(input_dir, name, batch, source)
        start(
            read_parquet_stream(spark, input_dir, source), warehouse
        ).awaitTermination()
        files = (tmp_path / "warehouse" / kept).rglob("*.parquet")
        rows_on_disk.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert rows_on_disk[1] - rows_on_disk[0] == 30
    stored_rows = collect_sorted_rows(warehouse.read(kept))
    assert len(stored_rows) == 3_000 and sum("new" in row for row in stored_rows) == 30


def test_two_streams_can_write_to_fact_table_concurrently(spark, tmp_path, awkward_dir):
    warehouse = Warehouse(spark, tmp_path)
    adopt_tables(warehouse, awkward_dir)
    sources = {
        "stg_discharges": stays.start_loading,
        "discharge_corrections": stays.start_correcting,
    }
    queries = [
        start(
            read_parquet_stream(
                spark, table_path(awkward_dir, name), name, bytes_per_batch=1
            ),
            warehouse,
        )
        for name, start in sources.items()
    ]
    for query in queries:
        query.awaitTermination()
    fact_df = warehouse.read("discharges")
    assert fact_df.filter("received_at IS NOT NULL").count() == len(
        generate_edge_case_tables(1)["stg_discharges"]
    )
    columns = ["discharge_id", *CORRECTED_COLUMNS, "correction_id", "corrected_at"]
    preexisting_df = fact_df.filter("received_at IS NULL").select(*columns)
    assert_matches_reference_sql(
        preexisting_df, "stream_apply_corrections", awkward_dir
    )


@pytest.mark.parametrize("definition", STREAMS)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, tmp_path, awkward_dir, definition
):
    start, output_table = STREAMS[definition]
    is_correction_stream = start is stays.start_correcting
    source = "discharge_corrections" if is_correction_stream else "stg_discharges"
    root = tmp_path / "warehouse"
    input_dir = tmp_path / "inbox"
    initial_tables = (
        ["discharges"] if is_correction_stream else ["facilities", "counties"]
    )
    adopt_tables(Warehouse(spark, root), awkward_dir, initial_tables)
    rows = generate_edge_case_tables(seed=1)[source]
    random.Random(0).shuffle(rows)

    def write_batch_and_run(batch_index, warehouse_cls):
        write_input_file(input_dir, batch_index, rows[batch_index::3], source)
        stream_df = read_parquet_stream(spark, input_dir, source, bytes_per_batch=1)
        start(stream_df, warehouse_cls(spark, root)).awaitTermination()

    with pytest.raises(StreamingQueryException, match="saved its progress"):
        write_batch_and_run(0, FailsAfterPublish)
    first_snapshot = Warehouse(spark, root)
    with pytest.raises(StreamingQueryException, match="batch staged"):
        write_batch_and_run(1, FailsBeforePublish)
    write_batch_and_run(2, Warehouse)

    final_snapshot = Warehouse(spark, root)
    assert final_snapshot.release == first_snapshot.release + 2
    result_df = final_snapshot.read(output_table)
    if start is stays.start_loading:
        assert set(collect_sorted_rows(first_snapshot.read(output_table))) < set(
            collect_sorted_rows(result_df)
        )
        ids_df = result_df.select("discharge_id").filter("discharge_id > 0")
        assert ids_df.distinct().count() == len(rows)
        invalid_ids = collect_sorted_rows(
            result_df.filter("length(primary_diagnosis) > 255"), "discharge_id"
        )
        assert (
            invalid_ids
            and collect_sorted_rows(
                final_snapshot.read(VIOLATIONS_TABLE), "discharge_id"
            )
            == invalid_ids
        )
        result_df = result_df.withColumn("discharge_id", F.lit(None).cast("bigint"))
    if is_correction_stream:
        assert set(
            collect_sorted_rows(final_snapshot.read(UNMATCHED_TABLE), "discharge_id")
        ) == {(0,), (9_999,)}
    with connect(awkward_dir) as connection:
        expected = connection.sql(load_sql_definition(definition)).to_arrow_table()
    assert_tables_equal(result_df.select(*expected.column_names).toArrow(), expected)
