"""Tests for ingesting delivered files. The malformed lines are synthetic."""

import csv
import io
import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    NOW,
    records,
    collect_sorted_rows,
    table,
    create_test_warehouse,
)
from wardbook.plans.deliver import (
    REJECTS_TABLE,
    reconcile_loaded_lines,
    load_delivered_files,
)
from wardbook.plans.ingest import QUARANTINE_TABLE, STAGING_TABLE, ingest_folder
from wardbook.queries import warehouse as queries
from wardbook.schemas import SCHEMAS, STAGING_TEXT_COLUMNS
from wardbook.sources.deliveries import read_numbered_lines
from wardbook.sources.tables import read_table
from wardbook.sources.warehouse import Warehouse
from wardbook.staging.csv_records import parse_lines


def reference_split_fields(line):
    """Split a CSV line into fields character by character; return None if a quote is misplaced."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif (state == "closed") != (character == '"'):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else fields


def reference_parse_line(header, line):
    columns = (
        None
        if header is None
        else reference_split_fields(header.removeprefix("\N{BOM}"))
    )
    fields = reference_split_fields(line)
    error_checks = {
        "no_header": columns is None,
        "empty": line == "",
        "repeated_header": line == header,
        "malformed": fields is None or len(fields) != len(columns or []),
    }
    for status, has_error in error_checks.items():
        if has_error:
            return (status, *[None] * 13)
    values = dict(
        reversed(
            [(name.strip(" ").lower(), text) for name, text in zip(columns, fields)]
        )
    )
    return ("ok", *(values.get(name) or None for name in STAGING_TEXT_COLUMNS))


def expected_rows(lines):
    headers = {file_name: text for file_name, line_no, text in lines if line_no == 1}
    return [
        (file_name, line_no, *reference_parse_line(headers.get(file_name), text))
        for file_name, line_no, text in sorted(lines)
        if line_no != 1
    ]


def test_matches_reference_parser_on_sample_files(spark, sample_dir):
    lines = collect_sorted_rows(read_table(spark, sample_dir, "discharge_file_lines"))
    assert collect_sorted_rows(
        queries.ingest_discharge_files(spark, sample_dir)
    ) == expected_rows(lines)


def test_matches_reference_parser_on_all_short_lines_and_header_variants(spark):
    data_lines = [
        "".join(chars) for length in range(7) for chars in product('a",', repeat=length)
    ]
    data_lines += [' "a",b', '"' + 'x""' * 20_000 + '", y ', "age_raw,payer_raw"]
    headers = [
        "age_raw,payer_raw",
        '\N{BOM}" PAYER_RAW ",ward,Payer_Raw',
        "\N{BOM}age_raw,payer_raw",
        'age_raw,"payer_raw',
        "",
        None,
    ]
    lines = [
        (f"{index}.csv", line_no, text)
        for index, header in enumerate(headers)
        for line_no, text in enumerate([header, *data_lines], start=1)
        if text is not None
    ]
    lines_df = table(
        spark, "discharge_file_lines", records("file_name line_no line_text", *lines)
    )
    assert collect_sorted_rows(
        parse_lines(lines_df).drop("line_text")
    ) == expected_rows(lines)


def test_csv_ingest_preserves_values_and_line_numbers_across_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    rng = random.Random(0)
    rows = [(f"{n:05d}", "".join(rng.choices('é", x', k=6))) for n in range(2, 600)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("SOURCE_ROW_ID", "payer_raw"), *rows])
    (tmp_path / "in" / "late").mkdir(parents=True)
    (tmp_path / "in" / "a b.csv").write_text(
        buffer.getvalue() + '\r\n1,"open', encoding="utf-8-sig"
    )
    (tmp_path / "in" / "late" / "b.csv").write_text(
        "payer_raw,source_row_id\nHMO,00001\n"
    )

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    staging = ingest_folder(warehouse, tmp_path / "in", NOW)

    expected = [
        ("00001", "HMO", 2),
        *((row_id, payer, int(row_id)) for row_id, payer in rows),
    ]
    assert collect_sorted_rows(staging, "source_row_id payer_raw line_no") == expected
    quarantine = warehouse.read(QUARANTINE_TABLE)
    assert quarantine.columns == ["file_name", "line_no", "line_text", "line_status"]
    assert collect_sorted_rows(quarantine.drop("file_name")) == [
        (600, "", "empty"),
        (601, '1,"open', "malformed"),
    ]


def test_parquet_ingest_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        pa.table({"AGE_RAW": ["07"], "ward": [3]}), tmp_path / "in" / "a.parquet"
    )
    pq.write_table(
        pa.table({"payer_raw": ["HMO"], "age_raw": ["8"]}),
        tmp_path / "in" / "b.parquet",
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for _ in range(2):
        ingest_folder(warehouse, tmp_path / "in", NOW, "parquet")
    staging = warehouse.read(STAGING_TABLE)
    assert staging.schema == SCHEMAS["stg_discharges"]
    assert set(collect_sorted_rows(staging, "batch_no received_at")) == {(2, NOW)}
    assert collect_sorted_rows(staging, "age_raw payer_raw") == [
        ("07", None),
        ("8", "HMO"),
    ]


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError):
        ingest_folder(Warehouse(spark, tmp_path), tmp_path, NOW, "xlsx")


def test_file_load_is_idempotent_and_reconciles_every_line(spark, tmp_path):
    warehouse = create_test_warehouse(spark, tmp_path, discharges=[{"discharge_id": 9}])
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    files = {
        "a.csv": 'facility_name_raw,age_raw\nSt Mary,41\nSt Mary,41\nGhost,"open\n',
        "b.csv": "age_raw,facility_name_raw\n\n7,ST MARY\n",
    }
    for file_name in ("a.csv", "b.csv", "a.csv"):
        (input_dir / file_name).write_text(files[file_name])
        load_delivered_files(warehouse, read_numbered_lines(spark, input_dir), NOW)

    lines = reconcile_loaded_lines(warehouse).selectExpr(
        "right(file_name, 5) AS name", "*"
    )
    assert collect_sorted_rows(lines, "name line_no line_status facility_name age") == [
        ("a.csv", 2, "ok", "St Mary", 41),
        ("a.csv", 3, "ok", "St Mary", 41),
        ("a.csv", 4, "malformed", None, None),
        ("b.csv", 2, "empty", None, None),
        ("b.csv", 3, "ok", "St Mary", 7),
    ]
    assert (
        lines.filter("discharge_id > 9").select("discharge_id").distinct().count() == 3
    )
    assert collect_sorted_rows(warehouse.read(REJECTS_TABLE), "line_text") == [
        ("",),
        ('Ghost,"open',),
    ]
    assert warehouse.release == 3 and warehouse.read("facilities").count() == 2


def test_loads_one_stay_per_valid_sample_line(spark, sample_dir):
    lines = collect_sorted_rows(read_table(spark, sample_dir, "discharge_file_lines"))
    result = queries.load_delivered_files(spark, sample_dir)
    expected = [
        (*row[:3], (row[3] or "").strip(" ") or None) for row in expected_rows(lines)
    ]
    assert (
        collect_sorted_rows(result, "file_name line_no line_status source_row_id")
        == expected
    )
    ids = {
        discharge_id for (discharge_id,) in collect_sorted_rows(result, "discharge_id")
    } - {None}
    assert len(ids) == sum(row[2] == "ok" for row in expected)
