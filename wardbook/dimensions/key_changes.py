"""Validate dimension rekey and delete requests, and cascade key changes to child tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import RULES
from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold
from wardbook.operators.grouping import max_row_per_key
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned


@dataclass(frozen=True)
class DimensionKey:
    """A dimension's key column, and the child table with a foreign key of the same name."""

    table: str
    column: str
    child_table: str
    is_text: bool

    @property
    def new_column(self) -> str:
        return f"new_{self.column}"

    def comparable(self, column: str | None = None) -> Column:
        return (fold if self.is_text else F.col)(column or self.column)


FACILITY_KEY = DimensionKey(
    "facilities", "facility_id", child_table="discharges", is_text=False
)
COUNTY_KEY = DimensionKey(
    "counties", "county_code", child_table="facilities", is_text=True
)


def validate_rekey_requests(
    changes: DataFrame, dimension: DataFrame, key: DimensionKey
) -> DataFrame:
    """Return the latest rekey request per key, with a `refusal` reason that is null if accepted.

    A new key must not already exist or be the target of another request, so that all accepted
    requests can be applied together and in any order.
    """
    requests = max_row_per_key(
        changes.filter("change_kind = 'rekey'").withColumn("old", key.comparable()),
        "old",
        ["change_id", key.column, key.new_column],
    ).withColumn("new", key.comparable(key.new_column))
    existing_keys = dimension.select(key.comparable().alias("stored")).distinct()
    unique_target_requests = (
        requests.groupBy("new")
        .agg(F.min("old").alias("old"), F.count("*").alias("claims"))
        .filter("claims = 1")
        .join(existing_keys, F.expr("new = stored"), "left")
        .selectExpr("old", "stored IS NOT NULL AS is_taken")
    )
    max_length = RULES[key.table].max_lengths.get(key.column)
    rejection_reason = (
        F.when(F.isnull("stored"), "not_found")
        .when(F.isnull("new"), "new_key_missing")
        .when(F.length(key.new_column) > max_length, "new_key_too_long")
        .when(F.isnull("is_taken"), "new_key_contested")
        .when(F.col("is_taken"), "new_key_taken")
    )
    return (
        requests.join(unique_target_requests, "old", "left")
        .join(existing_keys, F.expr("old = stored"), "left")
        .select(
            "change_id", key.column, key.new_column, rejection_reason.alias("refusal")
        )
    )


def accepted_rekeys(validation_results: DataFrame, key: DimensionKey) -> DataFrame:
    """Build the old-to-new key mapping for `apply_rekeys` from the accepted requests."""
    accepted = validation_results.filter("refusal IS NULL")
    return accepted.select(
        *alias_columns(_old_key=key.comparable(), _new_key=key.new_column)
    )


def apply_rekeys(
    rows: DataFrame, rekeys: Pinned, key: DimensionKey, how: str = "left"
) -> DataFrame:
    """Update the key column, keeping the previous value as `old_<column>`.

    With an inner join, only the rows that change are returned.
    """
    matched = lookup(
        rows.withColumn("_old_key", key.comparable()), rekeys, "_old_key", how
    )
    return matched.withColumns(
        {
            key.column: F.coalesce("_new_key", key.column),
            f"old_{key.column}": F.col(key.column),
        }
    ).drop("_old_key", "_new_key")


def validate_delete_requests(
    changes: DataFrame, dimension: DataFrame, child_rows: DataFrame, key: DimensionKey
) -> DataFrame:
    """Return each delete request with its `outcome` and the count of `referring_rows` blocking it.

    Requests are validated against the current tables, so one delete never unblocks another.
    """
    join_key = key.comparable().alias("_key")
    reference_counts = child_rows.groupBy(join_key).agg(
        F.count("*").alias("referring_rows")
    )
    key_usage = (
        dimension.select(join_key)
        .distinct()
        .join(reference_counts, "_key", "left")
        .fillna(0, ["referring_rows"])
    )
    requests = changes.filter("change_kind = 'delete'").select(
        "change_id", key.column, join_key
    )
    outcome = (
        F.when(F.isnull("referring_rows"), "not_found")
        .when(F.col("referring_rows") > 0, "blocked")
        .otherwise("deleted")
    )
    result_columns = alias_columns(
        outcome=outcome, referring_rows=F.zeroifnull("referring_rows")
    )
    return lookup(requests, key_usage, "_key").select(
        "change_id", key.column, *result_columns
    )


def apply_deletes(
    dimension: DataFrame, validation_results: DataFrame, key: DimensionKey
) -> DataFrame:
    deleted_keys = validation_results.filter("outcome = 'deleted'").select(
        key.comparable().alias("_key")
    )
    return dimension.join(
        deleted_keys.distinct(), key.comparable() == F.col("_key"), "anti"
    )
