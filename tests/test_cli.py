"""End-to-end CLI tests, from ingesting synthetic files to publishing the dashboard."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.made_up import collect_sorted_rows
from wardbook.cli import main
from wardbook.quality.checks import with_failed_rules
from wardbook.queries.catalog import get_all_queries
from wardbook.sources.tables import table_path
from wardbook.sources.warehouse import Warehouse


def test_ingested_rows_are_loaded_idempotently_and_published(spark, tmp_path, capsys):
    landing_dir = tmp_path / "delivery"
    root = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    (landing_dir / "week.csv").write_text(
        "facility_name_raw,county_name_raw,payer_raw\nSt Mary,Alder,hmo\nST MARY,Alder,\nbroken\n"
    )
    main(["create", root])
    main(["ingest", root, str(landing_dir)])
    for _ in range(2):
        main(["load", root, "--load-id", "week 1"])
    main(["publish", root, "--format", "csv"])
    assert collect_sorted_rows(Warehouse(spark, root).read("county_burden")) == [
        ("Alder", 2, 1, 2.0, 0.0)
    ]
    main(
        [
            "publish",
            root,
            "--selection",
            "men",
            "--gender",
            "Male",
            "--start",
            "2023-01-01",
        ]
    )
    assert pq.read_table(f"{root}/dashboard/men/county_burden.parquet").num_rows == 0
    main(["ingest", root, str(landing_dir)])
    main(["load-batches", root])
    main(["query", "county_totals", root, "--output", str(tmp_path / "totals")])
    assert pq.read_table(tmp_path / "totals")["admissions"].to_pylist() == [4]
    main(["tables", root])
    main(["show", root, "quarantined_lines"])
    stdout = capsys.readouterr().out
    assert "payer_mix" in stdout and "malformed" in stdout


def test_query_documentation_is_up_to_date():
    listing = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in listing


def test_queries_are_listed_and_can_be_saved(spark, tmp_path, awkward_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    main(["query", "check_ranges", awkward_dir, "--output", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").num_rows == 3


def test_imported_tables_pass_quality_checks_after_cleanup_and_maintenance(
    spark, tmp_path, awkward_dir
):
    root = str(tmp_path)
    main(["adopt", root, awkward_dir])
    main(["correct", root, table_path(awkward_dir, "discharge_corrections")])
    main(["tidy", root])
    for command in ("rekey", "delete"):
        main([command, root, "facilities", table_path(awkward_dir, "facility_changes")])
    warehouse = Warehouse(spark, root)
    checked_discharges = with_failed_rules(
        warehouse.read("discharges"), warehouse.read("facilities")
    )
    assert set(collect_sorted_rows(checked_discharges, "failed_rules")) == {(None,)}
