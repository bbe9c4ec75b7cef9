"""File-based warehouse that updates tables using the write-audit-publish pattern.

Spark writes each result to a new directory, where a job can validate it. Publishing then commits
a release: a small JSON manifest listing each table's directories. Readers therefore see a job's
changes atomically, and an interrupted job leaves no partial updates. A warehouse supports only
one writer process at a time.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.concurrency import run_concurrently
from wardbook.schemas import FACT_TABLE, FACT_SORT_COLUMNS, YEAR_COLUMN
from wardbook.sources.files import HadoopDirectory
from wardbook.sources.stored import (
    NULL_YEAR_PARTITION,
    WRITE_OPTIONS,
    StoredTable,
    with_admission_year,
)

_WRITE_ID_COLUMN = "write_id"


class Warehouse:
    """A snapshot of the warehouse tables at a given release, defaulting to the latest."""

    def __init__(self, spark: SparkSession, root: str, release: int | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self._publishing = threading.Lock()
        self._writing_stays = threading.Lock()
        self._table_locks: dict[str, threading.Lock] = {}
        self._is_drafting = False
        self.root = self.folder.path
        self.release = self._latest_release() if release is None else release
        self._tables: dict[str, dict] = {}
        if self.release:
            self._tables = json.loads(
                self.folder.read_text(_release_manifest_path(self.release))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> StoredTable:
        if name not in self:
            raise KeyError(f"the warehouse at {self.root} has no table {name!r}")
        entry = self._tables[name]
        tuple_fields = {
            field: tuple(entry.get(field, ()))
            for field in ("paths", "key", "revisions")
        }
        schema = StructType.fromJson(entry["schema"])
        return StoredTable(
            self.spark, schema, file_format=entry["format"], **tuple_fields
        )

    def table_or_empty(self, name: str, schema: StructType) -> StoredTable:
        return self.table(name) if name in self else StoredTable(self.spark, schema)

    def extended(self, name: str, staged: StoredTable) -> StoredTable:
        """Return the union of the staged rows and the table's existing rows, if any."""
        return staged + self.table_or_empty(name, staged.schema)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def note(self, name: str, key: str, default: Any = None) -> Any:
        """Return a metadata value published with a table, such as the loads it contains."""
        return self._tables.get(name, {}).get("notes", {}).get(key, default)

    def lock_for(self, name: str) -> threading.Lock:
        """Return the table's lock, which writer threads must hold from read through publish."""
        return self._table_locks.setdefault(name, threading.Lock())

    def stage(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
    ) -> StoredTable:
        """Write `df` to a new directory that is not visible to readers until published.

        The fact table is always written as Parquet, partitioned by admission year.
        """
        if file_format not in WRITE_OPTIONS:
            raise ValueError(f"file_format must be one of {sorted(WRITE_OPTIONS)}")
        write_id = f"r{self.release + 1:06d}-{uuid.uuid4().hex[:12]}"
        if name == FACT_TABLE:
            return self._stage_stays(with_admission_year(df), write_id)
        path = f"{self.root}/{name}/{write_id}"
        df.write.save(
            path, file_format, partitionBy=partition_by, **WRITE_OPTIONS[file_format]
        )
        return StoredTable(self.spark, df.schema.toNullable(), (path,), file_format)

    def stage_divided(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[StoredTable, StoredTable]:
        """Stage the rows that pass and fail `condition` as two tables in a single write."""
        flagged_df = df.withColumn("_passed", F.coalesce(condition, F.lit(False)))
        staged = self.stage(name, flagged_df, partition_by=["_passed"]).without(
            "_passed"
        )

        def get_partition(value: str) -> StoredTable:
            path = f"{staged.paths[0]}/_passed={value}"
            return replace(staged, paths=(path,) if self.folder.has(path) else ())

        return get_partition("true"), get_partition("false")

    def stage_all(self, **tables: DataFrame) -> dict[str, StoredTable]:
        return run_concurrently(
            self.spark,
            {name: partial(self.stage, name, df) for name, df in tables.items()},
        )

    def publish(
        self,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Mapping[str, Any]] | None = None,
        drop: Iterable[str] = (),
    ) -> None:
        """Atomically drop tables and their metadata, set `tables` and merge `notes` by table name.

        Raises FileExistsError if another writer has published since this warehouse was opened.
        """
        dropped = set(drop)
        with self._publishing:
            entries = {
                name: entry
                for name, entry in self._tables.items()
                if name not in dropped
            }
            for name, table in tables.items():
                entries[name] = {
                    "schema": table.schema.jsonValue(),
                    "paths": table.paths,
                    "format": table.file_format,
                    "key": table.key,
                    "revisions": table.revisions,
                    "notes": entries.get(name, {}).get("notes", {}),
                }
            for name, new_notes in (notes or {}).items():
                entries[name] = {
                    **entries[name],
                    "notes": {**entries[name]["notes"], **new_notes},
                }
            manifest_json = json.dumps(entries)
            if not self._is_drafting:
                self.folder.create(
                    _release_manifest_path(self.release + 1), manifest_json.encode()
                )
                self.release += 1
            self._tables = json.loads(manifest_json)

    @contextmanager
    def all_at_once(self) -> Iterator[None]:
        """Commit all `publish` calls in the block as one release, or roll back on failure.

        Uncommitted changes are visible only to this instance, so later steps can read them.
        """
        snapshot, self._is_drafting = self._tables, True
        try:
            yield
        except BaseException:
            self._tables = snapshot
            raise
        finally:
            self._is_drafting = False
        self.publish({})

    def _stage_stays(self, stays: DataFrame, write_id: str) -> StoredTable:
        """Write a new subdirectory in each year partition, sorting per task to avoid a shuffle."""
        sorted_stays = stays.withColumn(
            _WRITE_ID_COLUMN, F.lit(write_id)
        ).sortWithinPartitions(YEAR_COLUMN, _WRITE_ID_COLUMN, *FACT_SORT_COLUMNS)
        # Concurrent appends to the same directory would delete each other's uncommitted files.
        with self._writing_stays:
            sorted_stays.write.parquet(
                f"{self.root}/{FACT_TABLE}",
                "append",
                partitionBy=[YEAR_COLUMN, _WRITE_ID_COLUMN],
            )
        paths = self.folder.matching(
            f"{FACT_TABLE}/{YEAR_COLUMN}=*/{_WRITE_ID_COLUMN}={write_id}"
        )
        if not paths:
            # Write an empty Parquet file to preserve the schema.
            paths = [
                f"{self.root}/{FACT_TABLE}/{YEAR_COLUMN}={NULL_YEAR_PARTITION}/{_WRITE_ID_COLUMN}={write_id}"
            ]
            stays.drop(YEAR_COLUMN).limit(0).write.parquet(paths[0])
        return StoredTable(self.spark, stays.schema.toNullable(), tuple(paths))

    def _latest_release(self) -> int:
        """Find the latest release by exponential search, avoiding a directory listing.

        This relies on release numbers having no gaps.
        """
        latest, step = 0, 1
        while step:
            if self.folder.has(_release_manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _release_manifest_path(release: int) -> str:
    return f"_releases/{release:06d}.json"
