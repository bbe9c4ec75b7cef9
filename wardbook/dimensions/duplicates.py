"""Deduplicate facilities whose names are spelling variants of the same hospital.

Matching is blocked on county and the digits in the name, which keeps numbered campuses separate.
Names are normalized to letters and digits, without accents, before comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.functions.text import extract_digits, fold, normalize_alphanumeric
from wardbook.operators.graphs import connected_components
from wardbook.operators.lookup import lookup
from wardbook.operators.near_matches import near_match_links
from wardbook.operators.pinning import Pinned, checkpoint, pin
from wardbook.operators.projection import computed_once

MAX_EDITS = 2
BLOCKING_KEYS = ("county_key", "digits")


def dedupe_facilities(facilities: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Map each facility to the lowest id among its exact matches and among its fuzzy matches.

    Exact matches share a normalized name; fuzzy matches are within `max_edits` of it. The mapping
    is not transitive: a canonical facility may itself map to another.
    """
    normalized, distinct_names = normalize_facility_names(
        facilities, normalize_alphanumeric("facility_name")
    )
    min_id_matches = (
        near_match_links(distinct_names, BLOCKING_KEYS, max_edits)
        .groupBy("id")
        .agg(F.min("match_id").alias("match_id"))
        .join(
            distinct_names.rows.selectExpr("id AS match_id", "text AS match_text"),
            "match_id",
        )
    )
    return lookup(normalized, min_id_matches, "id").select(
        "facility_id",
        *alias_columns(
            standard_facility_id="id",
            canonical_facility_id=F.coalesce("match_id", "id"),
            edits=F.zeroifnull(F.levenshtein("text", "match_text", max_edits)),
        ),
    )


def cluster_facilities(facilities: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Cluster facilities by the connected components of their name matches."""
    normalized, distinct_names = normalize_facility_names(
        facilities, normalize_alphanumeric("facility_name")
    )
    clusters = label_clusters(
        normalized, near_match_links(distinct_names, BLOCKING_KEYS, max_edits)
    )
    return clusters.select("facility_id", "cluster_id", "cluster_name", "cluster_size")


def normalize_facility_names(
    facilities: DataFrame, name_expr: Column, by: Sequence[str] = ()
) -> tuple[DataFrame, Pinned]:
    """Return the facilities with `text` and `id`, and the distinct non-empty names per county.

    `text` is the normalized name and `id` is the lowest facility id that shares it. Matching runs
    on the distinct names, so exact duplicates add no matching cost.
    """
    normalized = computed_once(
        facilities, {"county_key": fold("county_code"), "text": name_expr}
    )
    name_keys = [*by, "county_key", "text"]
    distinct_names = pin(
        normalized.filter("text <> ''")
        .groupBy(name_keys)
        .agg(F.min("facility_id").alias("id"))
        .withColumn("digits", extract_digits("text"))
    )
    normalized = lookup(normalized, distinct_names, name_keys)
    return normalized.withColumn("id", F.coalesce("id", "facility_id")), distinct_names


def label_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each member with the id, name and size of its connected component in `edges`."""
    clustered = checkpoint(
        lookup(members, connected_components(edges), "id").selectExpr(
            "facility_id",
            "facility_name",
            "county_code",
            "coalesce(component, id) AS cluster_id",
        )
    )
    clusters = clustered.groupBy("cluster_id").agg(
        *alias_columns(
            cluster_name=F.min_by("facility_name", "facility_id"),
            cluster_size=F.count("*"),
        )
    )
    return lookup(clustered, clusters, "cluster_id")
