"""Add expensive derived columns without re-evaluating their expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns


def computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like `withColumns`, but stop later filters from inlining their expressions.

    Predicate pushdown through a projection copies the expression into every reference, which over
    a few layers multiplies both plan size and computation. Spark does not inline generator output,
    so the generator acts as an optimisation barrier.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))
