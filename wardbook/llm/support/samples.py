"""Deterministic, size-bounded samples for fitting models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.support.columns import sanitise_text


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the `size` rows whose unique key has the lowest hash, or all rows if there are fewer.

    Rows are prefiltered by hash with a safety margin, so only slightly more than `size` are sorted.
    """
    key_hash = F.xxhash64(key)
    fraction = (size + 8 * math.sqrt(size) + 32) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample at most `size` rows of `text` and integer `label`, one per `doc_id`.

    Null ids, null labels and ids with conflicting labels are dropped. Texts are deduplicated by id,
    keeping the first in byte order. A label with no matching document still counts towards `size`.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = F.broadcast(bounded_sample(consistent_labels, "doc_id", size))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    first_text = F.min(sanitise_text("text")).alias("text")
    return texts.groupBy("doc_id", "label").agg(first_text)
