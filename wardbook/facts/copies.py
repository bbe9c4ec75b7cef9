"""Deduplicate stays that were loaded more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, pin
from wardbook.schemas import LINEAGE_COLUMNS, YEAR_COLUMN

_AUDIT_COLUMNS = ("created_at", "updated_at", *LINEAGE_COLUMNS)


def find_duplicate_hashes(stays: DataFrame) -> Pinned:
    """Return the row hashes that repeat within a year. Only the year and hash are shuffled."""
    hashes = stays.filter("source_row_id IS NOT NULL").groupBy(
        YEAR_COLUMN, _row_hash(stays)
    )
    return pin(hashes.count().filter("count > 1").drop("count"))


def without_reloaded_copies(stays: DataFrame, suspects: Pinned) -> DataFrame:
    """Deduplicate on source ID and values, keeping the first stay, and add `copies_removed`.

    Stays without a source ID are all kept, since they could belong to different patients. Only
    rows matching `suspects` (from `find_duplicate_hashes`) are shuffled and compared, unless it
    is too large to broadcast, in which case the filtering join would shuffle every stay anyway.
    """
    if not suspects.fits_broadcast:
        return _select_first_occurrences(stays)
    hashed = stays.select("*", _row_hash(stays))
    candidates, unique = (
        lookup(
            hashed, suspects, [YEAR_COLUMN, "_row_hash"], how, match_nulls=True
        ).drop("_row_hash")
        for how in ("semi", "anti")
    )
    return _select_first_occurrences(candidates).union(
        unique.withColumn("copies_removed", F.lit(0))
    )


def _select_first_occurrences(stays: DataFrame) -> DataFrame:
    """Keep the lowest `discharge_id` per duplicate group. Map-side aggregation avoids skew."""
    fallback_key = F.when(F.isnull("source_row_id"), F.col("discharge_id"))
    audit_columns = [name for name in _AUDIT_COLUMNS if name in stays.columns]
    deduplicated = stays.groupBy(*_value_columns(stays), fallback_key).agg(
        F.min("discharge_id").alias("discharge_id"),
        *(F.min_by(name, "discharge_id").alias(name) for name in audit_columns),
        (F.count("*") - 1).alias("copies_removed"),
    )
    return deduplicated.select(*stays.columns, "copies_removed")


def _value_columns(stays: DataFrame) -> list[str]:
    return [
        name for name in stays.columns if name not in ("discharge_id", *_AUDIT_COLUMNS)
    ]


def _row_hash(stays: DataFrame) -> Column:
    return F.xxhash64(*_value_columns(stays)).alias("_row_hash")
