"""Publish the five dashboard extracts to stable paths, so a dashboard is configured only once."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wardbook.analytics.extracts import EXTRACT_GROUPS, EXTRACT_NAMES
from wardbook.analytics.filters import ALL_STAYS, FilterPreset
from wardbook.operators.concurrency import run_concurrently
from wardbook.schemas import FACT_TABLE
from wardbook.sources.stored import WRITE_OPTIONS, StoredTable
from wardbook.sources.warehouse import Warehouse


def publish_extracts(
    warehouse: Warehouse,
    file_format: str = "parquet",
    selection: FilterPreset = ALL_STAYS,
) -> None:
    """Replace the five extracts of a selection of stays, as Parquet or as CSV with a header.

    They become warehouse tables in one release, and are then copied to their `extract_path`.
    """
    warehouse.publish(stage_extracts(warehouse, file_format, selection))
    export_extracts(warehouse, selection)


def extract_path(
    warehouse: Warehouse,
    name: str,
    file_format: str = "parquet",
    selection: FilterPreset = ALL_STAYS,
) -> str:
    """Return the stable path of the single file holding an extract's latest published version."""
    return f"{warehouse.root}/dashboard/{selection.name}/{name}.{file_format}"


def read_extract(
    warehouse: Warehouse, name: str, selection: FilterPreset = ALL_STAYS
) -> DataFrame:
    """Read an extract from the stable path that dashboards use."""
    table = warehouse.table(_table_name(name, selection))
    path = extract_path(warehouse, name, table.file_format, selection)
    return replace(table, paths=(path,)).read()


def stage_extracts(
    warehouse: Warehouse, file_format: str, selection: FilterPreset = ALL_STAYS
) -> dict[str, StoredTable]:
    """Stage the extracts and return them by table name.

    Each is small (a top-N list or one row per label), so it is written as a single file.
    """
    stays, facilities, counties = map(
        warehouse.read, (FACT_TABLE, "facilities", "counties")
    )

    def stage_group(
        build_extracts: Callable[..., dict[str, DataFrame]],
    ) -> dict[str, StoredTable]:
        extracts = build_extracts(selection.of(stays), facilities, counties)
        tables = {
            _table_name(name, selection): df.coalesce(1)
            for name, df in extracts.items()
        }
        tasks = {
            name: partial(warehouse.stage, name, tables[name], file_format)
            for name in tables
        }
        return run_concurrently(warehouse.spark, tasks)

    staged_groups = run_concurrently(
        warehouse.spark,
        {group: partial(stage_group, group) for group in EXTRACT_GROUPS},
    )
    return {
        name: table
        for staged in staged_groups.values()
        for name, table in staged.items()
    }


def export_extracts(warehouse: Warehouse, selection: FilterPreset = ALL_STAYS) -> None:
    """Copy each extract to its stable path, and refresh any existing exports in other formats."""
    for name in EXTRACT_NAMES:
        table_name = _table_name(name, selection)
        published = warehouse.table(table_name)
        for file_format in WRITE_OPTIONS:
            target_path = extract_path(warehouse, name, file_format, selection)
            if file_format == published.file_format:
                source = published
            elif warehouse.folder.has(target_path):
                source = warehouse.stage(
                    table_name, published.read().coalesce(1), file_format
                )
            else:
                continue
            (part_file,) = warehouse.folder.matching(f"{source.paths[0]}/part-*")
            warehouse.folder.copy(part_file, target_path)


def _table_name(extract_name: str, selection: FilterPreset) -> str:
    return (
        extract_name
        if selection.name == ALL_STAYS.name
        else f"{extract_name}.{selection.name}"
    )
