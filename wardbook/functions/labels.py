"""Map values to standard labels."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column
from wardbook.functions.text import fold_literal
from wardbook.vocabulary import AGE_GROUPS, LabelRules


def label_by_exact_match(
    folded_text: ColumnOrName, rules: LabelRules, default: str
) -> Column:
    """Return the label of the first rule with a pattern equal to `folded_text`."""
    label_by_pattern: dict[str, str] = {}
    for label, patterns in rules:
        for pattern in patterns:
            label_by_pattern.setdefault(fold_literal(pattern), label)
    label_map = F.from_json(F.lit(json.dumps(label_by_pattern)), "map<string, string>")
    return F.coalesce(F.try_element_at(label_map, folded_text), F.lit(default))


def label_by_substring(
    folded_text: ColumnOrName, rules: LabelRules, default: str
) -> Column:
    """Return the label of the first rule with a pattern that is a substring of `folded_text`."""
    folded_text = as_column(folded_text)
    cases = [
        (folded_text.contains(fold_literal(pattern)), label)
        for label, patterns in rules
        for pattern in patterns
    ]
    return first_match(cases, default)


def age_group(age: ColumnOrName) -> Column:
    """Bucket an age into its age group without validating it. A null age returns null."""
    age = as_column(age)
    return first_match(
        [
            (age.isNotNull() if upper is None else age < upper, label)
            for label, upper in AGE_GROUPS
        ]
    )


def first_match(cases: list[tuple[Column, str]], default: str | None = None) -> Column:
    """Build a CASE WHEN expression from (condition, label) pairs, evaluated in order."""
    if not cases:
        return F.lit(default)
    case_expr = F.when(*cases[0])
    for condition, label in cases[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
