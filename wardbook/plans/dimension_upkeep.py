"""Jobs that update or delete dimension keys while preserving referential integrity."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import ConstraintViolation
from wardbook.dimensions.key_changes import (
    DimensionKey,
    accepted_rekeys,
    apply_deletes,
    apply_rekeys,
    validate_delete_requests,
    validate_rekey_requests,
)
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.pinning import checkpoint, pin
from wardbook.plans.fact_steps import stage_replacement
from wardbook.sources.warehouse import Warehouse


def cascade_rekey(
    warehouse: Warehouse, changes: DataFrame, key: DimensionKey
) -> dict[str, DataFrame]:
    """Apply valid rekey requests to a dimension and its child table in one release.

    Rejected requests are published with their reasons as `refused_<dimension>_rekeys`. Returns both
    updated tables by name, with each row's previous key as `old_<column>`.
    """
    dimension_df = warehouse.read(key.table)
    old_column = f"old_{key.column}"
    validated_requests = checkpoint(validate_rekey_requests(changes, dimension_df, key))
    rekeys = pin(accepted_rekeys(validated_requests, key))
    rekeyed_df = apply_rekeys(dimension_df, rekeys, key)
    if not rekeyed_df.groupBy(key.comparable()).count().filter("count > 1").isEmpty():
        raise ConstraintViolation(f"{key.column} would not be unique in {key.table}")
    child_table = warehouse.table(key.child_table)
    affected_df = apply_rekeys(child_table.read(), rekeys, key, "inner")
    rekey = partial(apply_rekeys, rekeys=rekeys, key=key)
    rejected_requests = validated_requests.filter("refusal IS NOT NULL")
    tables = {key.table: rekeyed_df, f"refused_{key.table}_rekeys": rejected_requests}
    tasks = {
        "parents": partial(warehouse.stage_all, **tables),
        "children": partial(
            stage_replacement,
            warehouse,
            child_table,
            affected_df,
            rekey,
            key.child_table,
        ),
    }
    staged, (rewritten, unchanged) = run_concurrently(warehouse.spark, tasks).values()
    parent_table = staged[key.table]
    warehouse.publish(
        {
            **staged,
            key.table: parent_table.without(old_column),
            key.child_table: unchanged + rewritten,
        }
    )
    unchanged_df = unchanged.read().withColumn(old_column, F.col(key.column))
    return {
        key.table: parent_table.read(),
        key.child_table: rewritten.read().unionByName(unchanged_df),
    }


def delete_unreferenced(
    warehouse: Warehouse, changes: Mapping[DimensionKey, DataFrame]
) -> dict[str, DataFrame]:
    """Apply delete requests to unreferenced rows, and return the validation results by table."""
    tasks = {
        key: partial(_validate_table_deletes, warehouse, requests, key)
        for key, requests in changes.items()
    }
    validation_results = run_concurrently(warehouse.spark, tasks)
    updated_tables = {
        key.table: apply_deletes(warehouse.read(key.table), result_df, key)
        for key, result_df in validation_results.items()
    }
    warehouse.publish(warehouse.stage_all(**updated_tables))
    return {key.table: result_df for key, result_df in validation_results.items()}


def _validate_table_deletes(
    warehouse: Warehouse, changes: DataFrame, key: DimensionKey
) -> DataFrame:
    return validate_delete_requests(
        changes, warehouse.read(key.table), warehouse.read(key.child_table), key
    )
