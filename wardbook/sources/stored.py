"""File-backed tables with merge-on-read revisions."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardbook.operators.literals import empty_table
from wardbook.operators.lookup import join_on
from wardbook.schemas import INT, YEAR_COLUMN

VERSION_COLUMN = "_version"
NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_YEAR_PARTITION_PATTERN = re.compile(
    rf"(?P<table>.*)/{YEAR_COLUMN}=(?P<year>[^/]+)(/[^/=]+=[^/]+)?"
)
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# Nulls are written as empty fields and empty strings as "". Spark only distinguishes them on read
# if `nullValue` is set, so use a sentinel that cannot match real data.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex},
}


@dataclass(frozen=True)
class StoredTable:
    """A table backed by directories. Columns not in `schema` are ignored; missing ones are null.

    `revisions` lists directories of updated rows. Reads return the latest version per `key`.
    """

    spark: SparkSession
    schema: StructType
    paths: tuple[str, ...] = ()
    file_format: str = "parquet"
    key: tuple[str, ...] = ()
    revisions: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        base_df = self._scan(self.paths, self.schema)
        if not self.revisions:
            return base_df
        revised_keys = self._scan(self.revisions, self.schema).select(*self.key)
        return join_on(base_df, revised_keys, self.key, "anti").union(
            self.latest_revisions()
        )

    def latest_revisions(self) -> DataFrame:
        versions = self._scan(
            self.revisions, StructType([*self.schema, StructField(VERSION_COLUMN, INT)])
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(VERSION_COLUMN))
        )
        return (
            versions.withColumn(VERSION_COLUMN, row_number)
            .filter(F.col(VERSION_COLUMN) == 1)
            .drop(VERSION_COLUMN)
        )

    def __add__(self, other: "StoredTable") -> "StoredTable":
        """Return the union of both tables, using this table's schema."""
        return replace(
            self,
            paths=self.paths + other.paths,
            key=self.key or other.key,
            revisions=self.revisions + other.revisions,
        )

    def with_column(self, field: StructField, after: str) -> "StoredTable":
        """Return the table with a nullable column added if missing. No files are rewritten."""
        if field.name in self.schema.names:
            return self
        fields = list(self.schema)
        fields.insert(
            self.schema.names.index(after) + 1, StructField(field.name, field.dataType)
        )
        return replace(self, schema=StructType(fields))

    def without(self, *columns: str) -> "StoredTable":
        remaining_fields = [field for field in self.schema if field.name not in columns]
        return replace(self, schema=StructType(remaining_fields))

    def split_by_year(
        self, affected_df: DataFrame
    ) -> tuple["StoredTable", "StoredTable"]:
        """Split into year partitions with rows in `affected_df` and those an update can skip.

        A table that is not fully partitioned by year is treated as a single partition.
        """
        if not all(map(_YEAR_PARTITION_PATTERN.fullmatch, self.paths)):
            empty = self._only(lambda path: False)
            return (empty, self) if affected_df.isEmpty() else (self, empty)
        years = (
            affected_df.select(F.col(YEAR_COLUMN).cast("string")).distinct().collect()
        )
        partition_values = {year or NULL_YEAR_PARTITION for (year,) in years}

        def is_affected(path: str) -> bool:
            return _YEAR_PARTITION_PATTERN.fullmatch(path)["year"] in partition_values

        return self._only(is_affected), self._only(lambda path: not is_affected(path))

    def _only(self, predicate: Callable[[str], bool]) -> "StoredTable":
        paths, revisions = (
            tuple(filter(predicate, dirs)) for dirs in (self.paths, self.revisions)
        )
        return replace(self, paths=paths, revisions=revisions)

    def _scan(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        """Read `paths`, taking the year from the partition path, or else from `admission_date`."""
        paths_by_base = defaultdict(list)
        for path in paths:
            partition_match = _YEAR_PARTITION_PATTERN.fullmatch(path)
            paths_by_base[partition_match and partition_match["table"]].append(path)

        def read_paths(base_path: str | None) -> DataFrame:
            options = _READ_OPTIONS[self.file_format] | (
                {"basePath": base_path} if base_path else {}
            )
            df = self.spark.read.load(
                paths_by_base[base_path], self.file_format, schema, **options
            )
            if not base_path and {YEAR_COLUMN, "admission_date"} <= set(schema.names):
                df = with_admission_year(df)
            return df if df.columns == schema.names else df.to(schema)

        dfs = list(map(read_paths, paths_by_base)) or [empty_table(self.spark, schema)]
        return reduce(DataFrame.union, dfs)


def with_admission_year(stays: DataFrame) -> DataFrame:
    return stays.withColumn(YEAR_COLUMN, F.year("admission_date"))
