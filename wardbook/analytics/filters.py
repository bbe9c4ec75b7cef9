"""Global dashboard filters. Apply them before an extract to recompute its shares and ranks.

The predicates compare stored columns with literals, so they are pushed down to the Parquet scan.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.schemas import YEAR_COLUMN


@dataclass(frozen=True)
class FilterPreset:
    """A named set of filter values. A value of None disables that filter."""

    name: str
    genders: Sequence[str] | None = None
    races: Sequence[str] | None = None
    years: Sequence[int] | None = None
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"{self.name!r} must be letters, digits, _ and -, to name a folder"
            )
        filters = (self.genders, self.races, self.years, self.start, self.end)
        if self.name == "all" and any(value is not None for value in filters):
            raise ValueError("a selection with filters needs another name than 'all'")

    def of(self, stays: DataFrame) -> DataFrame:
        filtered_stays = slice_by_demographics(stays, self.genders, self.races)
        return slice_by_admission_period(
            filtered_stays, self.years, self.start, self.end
        )


ALL_STAYS = FilterPreset("all")


def slice_by_demographics(
    stays: DataFrame,
    genders: Sequence[str] | None = None,
    races: Sequence[str] | None = None,
) -> DataFrame:
    """Filter stays by exact match on gender and race labels. None disables a filter."""
    for column, labels in (("gender", genders), ("race_ethnicity", races)):
        if labels is not None:
            stays = stays.filter(F.col(column).isin(list(labels)))
    return stays


def slice_by_admission_period(
    stays: DataFrame,
    years: Sequence[int] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter to stays admitted in one of `years` and between `start` and `end`, inclusive.

    If the fact table is partitioned by year, partition pruning skips the other years.
    """
    admission_date = F.col("admission_date")
    admission_year = (
        F.col(YEAR_COLUMN) if YEAR_COLUMN in stays.columns else F.year(admission_date)
    )
    if years is not None:
        date_predicates = (
            admission_date.between(date(year, 1, 1), date(year, 12, 31))
            for year in years
        )
        stays = stays.filter(
            admission_year.isin(list(years))
            & reduce(or_, date_predicates, F.lit(False))
        )
    if start is not None:
        stays = stays.filter((admission_year >= start.year) & (admission_date >= start))
    if end is not None:
        stays = stays.filter((admission_year <= end.year) & (admission_date <= end))
    return stays
