"""Data quality reports on raw staging rows, for review before a load."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import percentage
from wardbook.functions.columns import alias_columns
from wardbook.functions.text import trim_to_null
from wardbook.operators.grouping import totals_by_label
from wardbook.schemas import STAGING_TEXT_COLUMNS
from wardbook.staging.cleaning import clean_rows, normalize_race_ethnicity
from wardbook.vocabulary import EXTENDED_RACE_RULES, RACE_RULES, LabelRules

PARSED_FIELDS = (
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "age",
    "total_charges",
)


def profile_columns(staging: DataFrame, rows_per_task: int = 200_000) -> DataFrame:
    """Profile each raw column per batch.

    Reports null, blank, padded and distinct counts, the maximum length and the most frequent
    value. Each task holds values from at most about `rows_per_task` rows, regardless of table size.
    """
    value_counts = _value_counts(staging, rows_per_task)
    metrics = {
        "staging_rows": "sum(count)",
        "null_rows": "sum(if(value IS NULL, count, 0))",
        "blank_rows": "sum(if(trim(value) = '', count, 0))",
        "padded_rows": "sum(if(trim(value) NOT IN ('', value), count, 0))",
        "distinct_values": "count(value)",
        "max_length": "max(length(value))",
        "top": "min(if(value IS NULL, NULL, struct(-count AS negated_rows, value)))",
    }
    profiles = value_counts.groupBy("batch_no", "column_name").agg(
        *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )
    return profiles.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "-top.negated_rows AS top_value_rows",
    )


def _value_counts(staging: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the `count` of each `value` per batch and column.

    A column's cardinality can be as high as the row count, so the number of partitions scales with
    the row count in both stages: the partial aggregation, which collapses frequent values within
    each partition, and the final sum.
    """
    parallelism = staging.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(staging.count() / rows_per_task))
    partition_id = F.pmod(
        F.hash("batch_no", *STAGING_TEXT_COLUMNS), F.lit(num_partitions)
    )
    group_columns = ["batch_no", "column_name", "value"]
    # Unlike `unpivot`, `stack` preserves the output partitioning, which avoids an extra shuffle.
    stack_args = ", ".join(f"'{name}', {name}" for name in STAGING_TEXT_COLUMNS)
    stack_expr = (
        f"stack({len(STAGING_TEXT_COLUMNS)}, {stack_args}) AS (column_name, value)"
    )
    return (
        staging.withColumn("_part", partition_id)
        .repartitionById(num_partitions, "_part")
        .selectExpr("_part", "batch_no", stack_expr)
        .groupBy("_part", *group_columns)
        .count()
        .repartition(num_partitions, *group_columns)
        .groupBy(*group_columns)
        .agg(F.sum("count").alias("count"))
    )


def cleaning_loss_by_facility(staging: DataFrame) -> DataFrame:
    """Count usable, missing and rejected values per facility and parsed field."""
    counts = {"staging_rows": F.count("*")}
    for field in PARSED_FIELDS:
        counts[f"usable_{field}"] = F.count(field)
        counts[f"lost_{field}"] = F.expr(
            f"count_if({field} IS NULL AND trim({field}_raw) <> '')"
        )
    cleaned = clean_rows(staging).withColumn(
        "facility_name", trim_to_null("facility_name_raw")
    )
    stack_args = ", ".join(
        f"'{field}', usable_{field}, lost_{field}" for field in PARSED_FIELDS
    )
    return (
        totals_by_label(cleaned, ["facility_name"], **counts)
        .selectExpr(
            "facility_name",
            "staging_rows",
            f"stack({len(PARSED_FIELDS)}, {stack_args}) AS (field_name, usable_rows, lost_rows)",
        )
        .select(
            "facility_name",
            "field_name",
            "staging_rows",
            "usable_rows",
            F.expr("staging_rows - usable_rows - lost_rows AS missing_rows"),
            "lost_rows",
            percentage("usable_rows", "staging_rows").alias("pct_usable"),
        )
    )


def reconcile_with_fact(staging: DataFrame, stays: DataFrame) -> DataFrame:
    """Count staging and fact rows per source id, and flag ids that an append would duplicate."""
    source_id = "trim(source_row_id) AS source_row_id"
    combined = stays.selectExpr(source_id, "discharge_id").union(
        staging.selectExpr(source_id, "NULL")
    )
    presence = (
        F.when(F.col("fact_rows") == 0, "staging_only")
        .when(F.col("staging_rows") == 0, "fact_only")
        .otherwise("both")
    )
    return (
        combined.filter("source_row_id <> ''")
        .groupBy("source_row_id")
        .agg(
            *alias_columns(
                staging_rows=F.count_if(F.isnull("discharge_id")),
                fact_rows=F.count("discharge_id"),
                first_discharge_id=F.min("discharge_id"),
            )
        )
        .select(
            "source_row_id",
            "staging_rows",
            "fact_rows",
            presence.alias("presence"),
            F.expr(
                "staging_rows > 0 AND staging_rows + fact_rows > 1 AS would_duplicate"
            ),
            "first_discharge_id",
        )
    )


def race_rule_change_impact(
    staging: DataFrame,
    revised_rules: LabelRules = EXTENDED_RACE_RULES,
    default_rules: LabelRules = RACE_RULES,
) -> DataFrame:
    """Count rows for each pair of labels assigned by the default and revised race rules."""
    value_counts = staging.groupBy("race_ethnicity_raw").count()
    for name, rules in (
        ("default_label", default_rules),
        ("revised_label", revised_rules),
    ):
        value_counts = normalize_race_ethnicity(value_counts, rules).withColumnRenamed(
            "race_ethnicity", name
        )
    transitions = value_counts.groupBy("default_label", "revised_label").agg(
        F.sum("count").alias("staging_rows")
    )
    default_label_total = F.sum("staging_rows").over(
        Window.partitionBy("default_label")
    )
    return transitions.withColumn(
        "pct_of_default", percentage("staging_rows", default_label_total)
    )
