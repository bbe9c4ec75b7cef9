"""Group facilities into hospital systems by name."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.dimensions.duplicates import (
    BLOCKING_KEYS,
    MAX_EDITS,
    label_clusters,
    normalize_facility_names,
)
from wardbook.functions.hospital_names import (
    distinctive_words,
    tokenize_name,
    strip_site_suffix,
)
from wardbook.functions.text import normalize_alphanumeric
from wardbook.operators.near_matches import near_match_links
from wardbook.operators.pinning import checkpoint


def group_into_systems(facilities: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Label each facility with its system's id, size and name, taken from the lowest-id member.

    Within a county, two facilities are linked if they match on any of three name variants:

    - the name as spelled (fuzzy match);
    - the name with the campus suffix removed and abbreviations expanded (fuzzy match);
    - its distinctive words (exact match), e.g. "Alder General Hospital" and "Alder Medical Center".

    A system is a connected component of those links. Facilities in different counties are never
    linked, since unrelated hospitals often share a name.
    """
    variant_exprs = {
        "as_spelled": normalize_alphanumeric("facility_name"),
        "written_out": F.array_join("words", ""),
        "distinctive": F.array_join(distinctive_words("words"), ""),
    }
    name_variants = checkpoint(
        facilities.withColumn(
            "words", tokenize_name(strip_site_suffix("facility_name"))
        )
        .withColumns(variant_exprs)
        .unpivot(["facility_id", "county_code"], list(variant_exprs), "reading", "name")
    )
    normalized, distinct_names = normalize_facility_names(
        name_variants, F.col("name"), by=["reading"]
    )
    full_names = replace(
        distinct_names, rows=distinct_names.rows.filter("reading <> 'distinctive'")
    )
    fuzzy_edges = near_match_links(full_names, [*BLOCKING_KEYS, "reading"], max_edits)
    exact_edges = normalized.filter("id < facility_id").select("facility_id", "id")
    systems = label_clusters(
        facilities.withColumn("id", F.col("facility_id")),
        fuzzy_edges.union(exact_edges),
    )
    return systems.withColumnsRenamed(
        {
            "cluster_id": "system_id",
            "cluster_name": "system_name",
            "cluster_size": "system_facilities",
        }
    )
