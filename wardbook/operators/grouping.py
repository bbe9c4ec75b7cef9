"""Case- and accent-insensitive aggregation, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold


def totals_by_label(
    rows: DataFrame, labels: Sequence[str], by: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Compute sums and counts grouped by the exact keys `by` and the normalized `labels`.

    Rows are pre-aggregated by exact label, using a plain hash aggregate with map-side combining.
    Only that much smaller result is normalized. See `merge_label_variants` for the output columns.
    """
    return merge_label_variants(
        rows.groupBy(*by, *labels).agg(*alias_columns(**totals)), labels, by, [*totals]
    )


def merge_label_variants(
    rows: DataFrame, labels: Sequence[str], by: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Sum `total_cols` across rows whose labels differ only in case or accents.

    Each label holds the group's bytewise smallest variant, and `<label>_key` its normalized form.
    """
    normalized_keys = {f"{label}_key": fold(label) for label in labels}
    return (
        rows.withColumns(normalized_keys)
        .groupBy(*by, *normalized_keys)
        .agg(
            *(F.min(label).alias(label) for label in labels),
            *(F.sum(name).alias(name) for name in total_cols),
        )
    )


def max_row_per_key(
    rows: DataFrame, key: str, columns: Sequence[str | Column], **aggregates: Column
) -> DataFrame:
    """Return `columns` from the last row per key when sorted by those columns, nulls first.

    Using an aggregate instead of a window reduces hot keys map-side, before the shuffle.
    """
    max_row = F.max(F.struct(*columns)).alias("_winner")
    return (
        rows.groupBy(key)
        .agg(max_row, *alias_columns(**aggregates))
        .select(key, "_winner.*", *aggregates)
    )
