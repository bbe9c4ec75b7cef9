"""Validate tables against their declared constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.constraints import RULES, ForeignKey, Range, TableRules
from wardbook.functions.columns import alias_columns
from wardbook.functions.dates import utc_date
from wardbook.functions.text import fold
from wardbook.operators.grouping import totals_by_label
from wardbook.operators.lookup import lookup
from wardbook.schemas import TEXT

Tables = Mapping[str, DataFrame]
RulesByTable = Mapping[str, TableRules]


def check_ranges(df: DataFrame, rules: TableRules = RULES["discharges"]) -> DataFrame:
    """Return the non-null row count, violation count and lowest violating key per range rule."""
    return _summarise_checks(
        df,
        {rule.name: _is_out_of_range(rule) for rule in rules.ranges},
        rules.primary_key,
    )


def check_consistency(stays: DataFrame, max_years_before_load: int = 10) -> DataFrame:
    """Run cross-column consistency checks, with the same output format as `check_ranges`."""
    nights = F.datediff("discharge_date", "admission_date")
    load_date = utc_date("created_at")
    min_admission_date = F.add_months(load_date, -12 * max_years_before_load)
    # Sources differ on whether length of stay includes both the admission and discharge day.
    length_matches_dates = F.col("length_of_stay").between(nights, nights + 1)
    checks = {
        "dates_reversed": nights < 0,
        "length_contradicts_dates": F.when(nights >= 0, ~length_matches_dates),
        "discharged_after_load": F.col("discharge_date") > load_date,
        "admitted_long_before_load": F.col("admission_date") < min_admission_date,
    }
    return _summarise_checks(stays, checks, "discharge_id")


def check_columns(tables: Tables, rules: RulesByTable = RULES) -> DataFrame:
    """Count violations of each not_null and max_length rule, scanning each table once."""

    def check_table(name: str) -> DataFrame:
        checks = [
            (column, "not_null", f"{column} IS NULL") for column in rules[name].required
        ]
        checks += [
            (column, "max_length", predicate)
            for column, predicate in _too_long_predicates(rules[name]).items()
        ]
        result_structs = ", ".join(
            f"struct('{name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, "
            f"count_if({predicate}) AS violations)"
            for column, rule, predicate in checks
        )
        return (
            tables[name]
            .selectExpr(f"array({result_structs}) AS results")
            .select(F.inline("results"))
        )

    return reduce(DataFrame.union, map(check_table, tables))


def check_unique_keys(tables: Tables, rules: RulesByTable = RULES) -> DataFrame:
    """Return duplicate values in unique keys. Text comparison ignores case and accents."""
    duplicate_dfs = (
        _find_duplicate_values(df, column).select(
            *alias_columns(table_name=F.lit(name), column_name=F.lit(column)),
            F.col(column).cast("string").alias("key_value"),
            "copies",
        )
        for name, df in tables.items()
        for column in rules[name].keys
    )
    return reduce(DataFrame.union, duplicate_dfs)


def check_foreign_keys(tables: Tables, rules: RulesByTable = RULES) -> DataFrame:
    """Return one row per foreign key and orphaned child row. Null foreign keys pass."""
    orphan_dfs = (
        lookup(
            df, find_orphan_keys(df, tables[key.parent], key), key.column, "semi"
        ).select(
            F.lit(key.name).alias("relation_name"),
            F.col(rules[name].primary_key).alias("child_id"),
            F.col(key.column).cast("string").alias("missing_key"),
        )
        for name, df in tables.items()
        for key in rules[name].foreign_keys
    )
    return reduce(DataFrame.union, orphan_dfs)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: ForeignKey
) -> DataFrame:
    """Return the distinct foreign key values missing from the parent table.

    The result is small even when the parent table is too large to broadcast, so joining against
    it usually avoids shuffling the child table.
    """
    join_key = fold if child_df.schema[key.column].dataType == TEXT else F.col
    parent_keys = parent_df.select(join_key(key.parent_column).alias("_parent"))
    child_keys = child_df.select(key.column).dropna().distinct()
    return child_keys.join(
        parent_keys, join_key(key.column) == F.col("_parent"), "anti"
    )


def with_failed_rules(
    stays: DataFrame, facilities: DataFrame, rules: TableRules = RULES["discharges"]
) -> DataFrame:
    """Add `failed_rules`, a comma-separated list of the rules a stay violates, or null if none."""
    key = next(key for key in rules.foreign_keys if key.parent == "facilities")
    orphan_keys = find_orphan_keys(stays, facilities, key).withColumn(
        "_is_unknown", F.lit(True)
    )
    checks = {
        "facility_missing": F.isnull(key.column),
        "facility_unknown": F.col("_is_unknown"),
        **{rule.name: _is_out_of_range(rule) for rule in rules.ranges},
        "text_too_long": F.expr(
            " OR ".join(["false", *_too_long_predicates(rules).values()])
        ),
    }
    failed = F.concat_ws(
        ",", *(F.when(predicate, name) for name, predicate in checks.items())
    )
    return lookup(stays, orphan_keys, key.column).select(
        *stays.columns, F.nullif(failed, F.lit("")).alias("failed_rules")
    )


def count_violations(
    df: DataFrame, rules: TableRules, parent_tables: Tables
) -> DataFrame:
    """Return `rule_name`, `violations` and `is_blocking` for each of a table's rules.

    Max-length violations are non-blocking because the files store text without truncation.
    Unenforced foreign keys are skipped. A single scan validates values and groups by the foreign
    keys; each unique key then needs a scan of its own column.
    """
    checks = [
        (f"{column}_missing", F.isnull(column), True) for column in rules.required
    ]
    checks += [(rule.name, _is_out_of_range(rule), True) for rule in rules.ranges]
    checks += [
        (f"{name}_too_long", F.expr(predicate), False)
        for name, predicate in _too_long_predicates(rules).items()
    ]
    enforced_keys = [key for key in rules.foreign_keys if key.enforced]
    grouped = df.groupBy(*(key.column for key in enforced_keys)).agg(
        *(F.count_if(predicate).alias(name) for name, predicate, _ in checks)
    )
    totals = [
        (name, F.zeroifnull(F.sum(name)), is_blocking)
        for name, _, is_blocking in checks
    ]
    for key in enforced_keys:
        join_key = fold if df.schema[key.column].dataType == TEXT else F.col
        parent_keys = (
            parent_tables[key.parent]
            .select(join_key(key.parent_column).alias(key.name))
            .distinct()
        )
        grouped = grouped.join(
            parent_keys, join_key(key.column) == F.col(key.name), "left"
        )
        totals.append(
            (key.name, F.count_if(F.isnotnull(key.column) & F.isnull(key.name)), True)
        )
    result_structs = F.array(*(F.struct(*map(F.lit, total)) for total in totals))
    count_dfs = [
        grouped.agg(result_structs.alias("results")).select(F.inline("results"))
    ]
    for column in rules.keys:
        duplicate_count_df = _count_duplicate_keys(df, column).agg(
            F.zeroifnull(F.sum("surplus"))
        )
        count_dfs.append(
            duplicate_count_df.selectExpr(f"'{column}_repeated'", "*", "true")
        )
    return reduce(DataFrame.union, count_dfs).toDF(
        "rule_name", "violations", "is_blocking"
    )


def _summarise_checks(
    df: DataFrame, checks: Mapping[str, Column], key: str
) -> DataFrame:
    """Return one summary row per check, computed in a single scan.

    A check evaluates to true for a violation and to null where it doesn't apply.
    """
    result_structs = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(is_violation).alias("checked_rows"),
            F.count_if(is_violation).alias("violations"),
            F.min(F.when(is_violation, F.col(key))).alias(f"first_{key}"),
        )
        for name, is_violation in checks.items()
    )
    return df.agg(F.array(*result_structs).alias("results")).select(F.inline("results"))


def _is_out_of_range(rule: Range) -> Column:
    below_min = F.col(rule.column) < rule.low
    return (
        below_min if rule.high is None else below_min | (F.col(rule.column) > rule.high)
    )


def _too_long_predicates(rules: TableRules) -> dict[str, str]:
    return {
        column: f"length({column}) > {limit}"
        for column, limit in rules.max_lengths.items()
    }


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    values = df.select(column).dropna()
    if df.schema[column].dataType == TEXT:
        return totals_by_label(values, [column], copies=F.count("*")).filter(
            "copies > 1"
        )
    bucketed = values.withColumn("group", _id_bucket(column))
    candidates = lookup(bucketed, _count_duplicate_keys(df, column), "group", "semi")
    return (
        candidates.groupBy(column)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def _count_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return key groups that contain duplicates, with `surplus` as rows minus distinct values.

    Ids are bucketed into ranges of 64, each tracked in a 64-bit bitmap. Because ids are mostly
    consecutive, this verifies uniqueness while shuffling far fewer rows than grouping by id.
    """
    if df.schema[column].dataType == TEXT:
        group_key, distinct_count_sql = fold(column), "1"
    else:
        group_key = _id_bucket(column)
        distinct_count_sql = f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))"
    grouped = df.select(column).dropna().groupBy(group_key.alias("group"))
    return grouped.agg(F.expr(f"count(*) - {distinct_count_sql} AS surplus")).filter(
        "surplus > 0"
    )


def _id_bucket(column: str) -> Column:
    return F.shiftright(column, 6)
