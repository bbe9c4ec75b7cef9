"""Validate staged tables before they are published."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import RULES, ConstraintViolation, TableRules
from wardbook.operators.concurrency import run_concurrently
from wardbook.quality.checks import count_violations
from wardbook.sources.stored import StoredTable
from wardbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_table_rules(warehouse: Warehouse, table_name: str) -> TableRules:
    """Return the rules in the table's metadata, or the defaults for an externally created table."""
    stored_rules = warehouse.note(table_name, "rules")
    return TableRules.from_dict(stored_rules) if stored_rules else RULES[table_name]


def require_not_null(staging: DataFrame, column: str) -> None:
    """Raise if a column needed to order or split the staging rows is missing or contains nulls."""
    if column not in staging.columns or not staging.filter(F.isnull(column)).isEmpty():
        raise ConstraintViolation(f"every staging row needs a {column}")


def audit(warehouse: Warehouse, staged: Mapping[str, StoredTable]) -> None:
    """Raise if staged rows violate key or range constraints, and log any text length violations."""

    def validate_table(name: str) -> None:
        rules = get_table_rules(warehouse, name)
        parent_tables = {
            foreign_key.parent: (
                staged.get(foreign_key.parent) or warehouse.table(foreign_key.parent)
            ).read()
            for foreign_key in rules.foreign_keys
            if foreign_key.enforced
        }
        rule_counts = count_violations(
            staged[name].read(), rules, parent_tables
        ).collect()
        violations = {
            row.rule_name: row.violations for row in rule_counts if row.violations
        }
        if any(row.violations and row.is_blocking for row in rule_counts):
            raise ConstraintViolation(f"{name} breaks its rules: {violations}")
        if violations:
            logger.warning("%s keeps over-long text: %s", name, violations)

    run_concurrently(
        warehouse.spark, {name: partial(validate_table, name) for name in staged}
    )
