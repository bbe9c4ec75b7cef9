"""Row-by-row changes to stored stays."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import MAX_AGE
from wardbook.functions.labels import age_group

# When each value is impossible. A very long stay is suspect but not impossible, and is kept.
_INVALID_VALUE_CONDITIONS = {
    "length_of_stay": "length_of_stay < 0",
    "total_charges": "total_charges < 0",
    "age": f"age < 0 OR age > {MAX_AGE}",
}


def find_invalid_stays(stays: DataFrame) -> DataFrame:
    """The stays with an impossible value. Parquet statistics skip the files without any."""
    return stays.filter(" OR ".join(_INVALID_VALUE_CONDITIONS.values()))


def null_impossible_values(stays: DataFrame, run_time: datetime) -> DataFrame:
    """Set impossible values to null, stamp the stays concerned and count their `values_nulled`."""
    nulled = " + ".join(
        f"if({test}, 1, 0)" for test in _INVALID_VALUE_CONDITIONS.values()
    )
    repaired = {
        name: F.expr(f"if({test}, NULL, {name})")
        for name, test in _INVALID_VALUE_CONDITIONS.items()
    }
    counted = stays.withColumn("values_nulled", F.expr(nulled))
    return update_values(counted, repaired, run_time).drop("is_changed")


def update_values(
    stays: DataFrame, values: Mapping[str, Column], run_time: datetime
) -> DataFrame:
    """Set columns to new values; add `is_changed` and stamp `updated_at` where any differs."""
    new_values = F.struct(*(value.alias(name) for name, value in values.items()))
    changed = stays.withColumns(
        {**values, "is_changed": F.struct(*values) != new_values}
    )
    stamp = F.when(F.col("is_changed"), F.lit(run_time)).otherwise(F.col("updated_at"))
    return changed.withColumn("updated_at", stamp)


def find_stays_missing_age_group(stays: DataFrame) -> DataFrame:
    return stays.filter("age_group IS NULL AND age IS NOT NULL")


def fill_age_group(stays: DataFrame) -> DataFrame:
    """Give stays without an age group the one of their stored age.

    A group that a load derived from an impossible raw age is kept, though that age is now null.
    """
    return stays.withColumn("age_group", F.coalesce("age_group", age_group("age")))
