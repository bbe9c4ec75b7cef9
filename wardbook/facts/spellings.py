"""Cluster misspelled diagnosis descriptions by fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import extract_digits, normalize_alphanumeric
from wardbook.operators.graphs import connected_components
from wardbook.operators.lookup import lookup
from wardbook.operators.near_matches import near_match_links
from wardbook.operators.pinning import checkpoint, pin


def cluster_diagnosis_spellings(stays: DataFrame, max_edits: int = 1) -> DataFrame:
    """Map each distinct spelling to its cluster's most frequent spelling and total admissions.

    Two spellings match if their normalized forms are within edit distance `max_edits` and have
    the same digits, which keeps "grade 1" and "grade 2" separate. Clusters are the connected
    components of the match graph.
    """
    spellings = checkpoint(
        stays.filter("primary_diagnosis IS NOT NULL")
        .groupBy("primary_diagnosis")
        .agg(F.count("*").alias("admissions"))
        .withColumn("text", normalize_alphanumeric("primary_diagnosis"))
        .withColumn("spelling_id", F.monotonically_increasing_id())
    )
    normalized = pin(
        spellings.filter("text <> ''")
        .groupBy("text")
        .agg(F.min("spelling_id").alias("id"))
        .withColumn("digits", extract_digits("text"))
    )
    components = connected_components(
        near_match_links(normalized, ["digits"], max_edits)
    )
    clustered = lookup(
        lookup(spellings, normalized, "text"), components, "id"
    ).selectExpr(
        "primary_diagnosis",
        "admissions",
        "coalesce(component, id, spelling_id) AS cluster",
    )
    most_frequent = F.min(F.struct(-F.col("admissions"), "primary_diagnosis"))
    clusters = clustered.groupBy("cluster").agg(
        most_frequent["primary_diagnosis"].alias("canonical_diagnosis"),
        F.sum("admissions").alias("cluster_admissions"),
    )
    return lookup(clustered, clusters, "cluster").drop("cluster")
