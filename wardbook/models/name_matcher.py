"""Fuzzy matching of hospital names with a classifier trained on labelled pairs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.hospital_names import distinctive_words, tokenize_name
from wardbook.functions.text import extract_digits, normalize_alphanumeric
from wardbook.models.learning import Feature, binned_feature, with_class_probabilities

# Larger distances add no signal. The cap keeps the Levenshtein cost linear in name length.
_MAX_EDIT_DISTANCE = 12
_DISTANCE_BOUNDS = (1, 2, 3, 4, 6, 9)


def match_name_pairs(pairs: DataFrame, train_before: date) -> DataFrame:
    """Train on the pairs labelled before `train_before` and score the remaining pairs.

    All features are symmetric in the two names and are case- and accent-insensitive.
    """
    label = F.when(
        F.col("reviewed_on") < train_before, F.col("same_hospital").cast("int")
    )
    df = pairs.withColumn("label", label).fillna("", ["name_a", "name_b"])
    for side in "ab":
        name_col = f"name_{side}"
        words_col = f"words_{side}"
        df = df.withColumn(words_col, tokenize_name(name_col)).withColumns(
            {
                f"letters_{side}": normalize_alphanumeric(name_col),
                f"written_out_{side}": F.array_join(words_col, ""),
                f"core_{side}": F.array_join(distinctive_words(words_col), ""),
            }
        )
    edit_distances = {
        form: F.expr(
            f"coalesce(nullif(levenshtein({form}_a, {form}_b, {_MAX_EDIT_DISTANCE}), -1), {_MAX_EDIT_DISTANCE})"
        )
        for form in ("letters", "written_out", "core")
    }
    token_diff_counts = [
        F.array_size(F.array_except(f"words_{a}", f"words_{b}"))
        for a, b in ("ab", "ba")
    ]
    features = [
        Feature(extract_digits("name_a") != extract_digits("name_b")),
        binned_feature(F.least("letters", "written_out"), _DISTANCE_BOUNDS),
        binned_feature("core", _DISTANCE_BOUNDS),
        Feature(F.least(*token_diff_counts, F.lit(4))),
        Feature(F.least(F.greatest(*token_diff_counts), F.lit(4))),
        Feature(F.expr("letters_a = '' OR letters_b = ''")),
    ]
    return (
        with_class_probabilities(df.withColumns(edit_distances), features, classes=2)
        .filter("label IS NULL")
        .selectExpr(
            "pair_id",
            "same_hospital",
            "probabilities[1] AS match_probability",
            "probabilities[1] >= 0.5 AS is_match",
        )
    )
