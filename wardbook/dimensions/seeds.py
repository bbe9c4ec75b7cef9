"""Seed rows for every warehouse: the fallback county and facility, and the standard payers.

Each seed function returns the full dimension with `is_new`. Existing rows never change, and a seed
row is skipped if any of its unique values already exists, ignoring case and accents.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import fold, fold_literal
from wardbook.operators.literals import literal_table
from wardbook.vocabulary import STANDARD_PAYERS, UNKNOWN, UNKNOWN_CODE, UNKNOWN_FACILITY


def seed_counties(counties: DataFrame, run_time: datetime) -> DataFrame:
    seed_row = {"county_code": UNKNOWN_CODE, "county_name": UNKNOWN}
    return _insert(counties, _find_missing_seed_rows(counties, [seed_row]), run_time)


def seed_payers(payers: DataFrame, run_time: datetime) -> DataFrame:
    seed_rows = [
        {"payer_code": payer, "display_name": payer} for payer in STANDARD_PAYERS
    ]
    return _insert(payers, _find_missing_seed_rows(payers, seed_rows), run_time)


def seed_facilities(facilities: DataFrame, run_time: datetime) -> DataFrame:
    new_rows = [
        {
            **seed_row,
            "facility_id": max_facility_id(facilities) + 1,
            "facility_code": UNKNOWN_CODE,
            "county_code": UNKNOWN_CODE,
        }
        for seed_row in _find_missing_seed_rows(
            facilities, [{"facility_name": UNKNOWN_FACILITY}]
        )
    ]
    return _insert(facilities, new_rows, run_time)


def max_facility_id(facilities: DataFrame) -> int:
    return facilities.agg(F.max("facility_id")).first()[0] or 0


def _find_missing_seed_rows(
    dimension: DataFrame, seed_rows: Sequence[dict]
) -> list[dict]:
    """Return the seed rows that don't conflict with an existing row on any column."""
    columns = list(seed_rows[0])
    normalized = dimension.select(*(fold(column).alias(column) for column in columns))
    conflict_exprs = [
        F.count_if(F.col(column) == fold_literal(seed_row[column])).alias(
            f"{index}_{column}"
        )
        for index, seed_row in enumerate(seed_rows)
        for column in columns
    ]
    conflict_counts = normalized.agg(*conflict_exprs).first()
    return [
        seed_row
        for index, seed_row in enumerate(seed_rows)
        if not any(conflict_counts[f"{index}_{column}"] for column in columns)
    ]


def _insert(
    dimension: DataFrame, new_rows: Sequence[dict], run_time: datetime
) -> DataFrame:
    existing = dimension.withColumn("is_new", F.lit(False))
    if not new_rows:
        return existing
    inserted = literal_table(
        dimension.sparkSession,
        [*new_rows[0], "created_at", "is_new"],
        [[*row.values(), run_time, True] for row in new_rows],
    )
    return existing.unionByName(inserted, allowMissingColumns=True)
