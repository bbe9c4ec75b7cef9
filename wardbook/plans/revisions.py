"""Frequent small changes to a large table: append the rows' new versions, compact now and then."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.pinning import Pinned, pin
from wardbook.operators.sifting import sparse_lookup
from wardbook.sources.stored import VERSION_COLUMN, StoredTable
from wardbook.sources.warehouse import Warehouse

MAX_REVISION_WRITES = 16
# Rewriting a table only when its revisions reach this share of it keeps the bytes written over
# time in proportion to the changes.
_REWRITE_THRESHOLD = 0.25


def stage_revision(
    warehouse: Warehouse,
    name: str,
    table: StoredTable,
    rows: DataFrame,
    key: Sequence[str],
) -> StoredTable:
    """The table with `rows`, which are distinct in `key`, added or replacing those of equal key."""

    def revised(stored: StoredTable, versions: DataFrame) -> StoredTable:
        staged = warehouse.stage(
            name, versions.withColumn(VERSION_COLUMN, F.lit(warehouse.release + 1))
        )
        return replace(
            stored, key=tuple(key), revisions=stored.revisions + staged.paths
        )

    if not table.paths:
        return warehouse.stage(name, rows)
    table = revised(table, rows)
    if len(set(map(basename, table.revisions))) <= MAX_REVISION_WRITES:
        return table
    size = warehouse.folder.size_of
    if sum(map(size, table.revisions)) >= _REWRITE_THRESHOLD * sum(
        map(size, table.paths)
    ):
        return warehouse.stage(name, table.read())
    return revised(replace(table, revisions=()), table.latest_revisions())


def materialise_with_key_range(
    rows: DataFrame, key: str, store: Callable[..., Pinned] = pin
) -> Pinned:
    """Pin a batch for `rows_with_keys`."""
    return store(rows, lowest_key=F.min(key), highest_key=F.max(key))


def filter_by_key_range(rows: DataFrame, batch: Pinned, key: str) -> DataFrame:
    """The rows within the batch's range of keys. Parquet statistics skip the files outside it."""
    return rows.filter(
        F.col(key).between(batch.metrics["lowest_key"], batch.metrics["highest_key"])
    )


def filter_by_batch_keys(rows: DataFrame, batch: Pinned, key: str) -> DataFrame:
    """The rows with a key of the batch."""
    return sparse_lookup(
        filter_by_key_range(rows, batch, key), batch.renamed(**{key: key}), key, "semi"
    )
