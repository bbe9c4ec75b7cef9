"""Column helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column


def sanitise_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def with_struct_fields(
    df: DataFrame, struct: Column, within: str | None = None
) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however often downstream filters reference its fields.
    If the caller's columns are nested in a struct column, pass its name as `within`. The result
    then contains only those nested columns and the new ones.
    """
    fields = F.inline(F.array(struct))
    prefix = f"{within}." if within else ""
    retained_cols = df.select(f"{prefix}*").drop(*df.select(fields).columns).columns
    return df.select(
        *(f"{prefix}`{name.replace('`', '``')}`" for name in retained_cols), fields
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used in a loop over an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
