"""Map raw payer labels to payer codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.text import fold_literal
from wardbook.operators.grouping import merge_label_variants
from wardbook.operators.literals import literal_table
from wardbook.vocabulary import OTHER, PAYER_RULES, LabelRules


def build_payer_map(staging: DataFrame, rules: LabelRules = PAYER_RULES) -> DataFrame:
    """Return every label in the rules or in staging, with its payer code and staging row count.

    Frequent labels with `is_rule` false are good candidates for new rules.
    """
    first_rule_per_key = {}
    for code, labels in rules:
        for label in labels:
            first_rule_per_key.setdefault(
                fold_literal(label), (fold_literal(label), label, code)
            )
    rule_labels = literal_table(
        staging.sparkSession,
        ["label_key", "rule_label", "rule_code"],
        first_rule_per_key.values(),
    )
    counts = staging.groupBy("payer_raw").count()
    label_variants = counts.withColumn("label", F.upper(F.trim("payer_raw"))).filter(
        "label <> ''"
    )
    staging_labels = merge_label_variants(label_variants, ["label"], [], ["count"])
    return rule_labels.join(staging_labels, "label_key", "full").select(
        *alias_columns(
            raw_label=F.coalesce("rule_label", "label"),
            payer_code=F.coalesce("rule_code", F.lit(OTHER)),
            is_rule=F.isnotnull("rule_code"),
            staging_rows=F.zeroifnull("count"),
        )
    )
