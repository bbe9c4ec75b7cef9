"""Helpers for functions that take either a column or its name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` or `struct`."""
    return [as_column(column).alias(name) for name, column in columns.items()]
