"""Group near-duplicate documents and deduplicate them to one row per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName
from wardbook.llm.dedup.confirmation import find_verified_components
from wardbook.llm.dedup.forest import search_forest
from wardbook.llm.dedup.minhash import SIGNATURE_TYPE, Similarity
from wardbook.llm.dedup.prefixes import find_prefix_edges
from wardbook.llm.support.columns import sanitise_text, with_struct_fields
from wardbook.llm.support.workers import map_texts
from wardbook.operators.graphs import connected_components
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, pin, pin_as_table

_ROW_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_bytes: int = 2**21
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `doc_id`, `text`.

    `component_id` is the smallest id in the row's connected component of similar texts, and `kept`
    is true when it equals the row's id. Identical shingle sets are deduplicated first. The LSH
    forest then finds candidate neighbourhoods, and only their texts are shuffled, to verify edges
    on the full sets in blocks of `block_bytes`, so there are no false positives. Sets in dense
    regions of the forest are also searched exactly, so no edge between them is missed. For other
    pairs, the false negative rate is a few in 100,000 exactly at the threshold.

    A text that is null or has no words matches nothing. Duplicate rows and rows that share an id
    are separate documents. `component_id` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, similarity, block_bytes).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_bytes: int = 2**21
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash and then arbitrarily. Rows
    without words are always kept.
    """
    duplicate_keys = pin(
        _assign_duplicate_groups(docs, similarity, block_bytes)
        .filter("n_shingles > 0")
        .withColumn(
            "leads", F.expr("doc_id <=> leader.doc_id AND text_hash = leader.text_hash")
        )
        .groupBy(*_ROW_KEY, "leads")
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count"),
        repeated_leaders=F.count_if("leads"),
    )
    keyed_docs = _select_with_row_key(docs, F.struct("*").alias("row"))
    flagged_docs = lookup(keyed_docs, duplicate_keys, _ROW_KEY, match_nulls=True)
    deduplicated = flagged_docs.filter("leads IS NULL")
    if duplicate_keys.metrics["repeated_leaders"]:
        deduplicated = deduplicated.union(
            flagged_docs.filter("leads").dropDuplicates(_ROW_KEY)
        )
    return deduplicated.select("row.*")


def _select_with_row_key(docs: DataFrame, column: ColumnOrName) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), column)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return each row's key and `n_shingles`, with the smallest key in its group as `leader`."""
    texts = _select_with_row_key(docs, "text")
    signature = map_texts(
        docs.sparkSession, similarity.signatures, "text", SIGNATURE_TYPE
    )
    doc_signatures = pin_as_table(
        with_struct_fields(texts, signature).drop("text")
    ).rows

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *_ROW_KEY)
    representative = F.min(
        F.struct(sort_key.alias("leader"), "n_shingles", "labels", "sketch")
    )
    nodes = pin_as_table(
        doc_signatures.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select(
            "set_key",
            "copies",
            "first.*",
            F.monotonically_increasing_id().alias("node"),
        )
    ).rows.select("*", "leader.doc_id", "leader.text_hash")

    members = _join_member_texts(
        texts, nodes, _find_candidate_neighbourhoods(texts, nodes, similarity)
    )
    components = find_verified_components(members, similarity, block_bytes)

    assignments = lookup(
        nodes, components.renamed(node="id", component="component"), "node"
    )
    assigned_nodes = assignments.filter("component IS NOT NULL")
    min_keys = assigned_nodes.groupBy("component").agg(F.min("leader").alias("first"))
    leaders = lookup(
        assignments.filter("component IS NOT NULL OR copies > 1"), min_keys, "component"
    )
    leaders = leaders.selectExpr("set_key", "coalesce(first, leader) AS leader")
    joined = lookup(
        doc_signatures.select(*_ROW_KEY, "n_shingles", "set_key"), leaders, "set_key"
    )
    return joined.select(
        *_ROW_KEY, "n_shingles", F.coalesce("leader", sort_key).alias("leader")
    )


def _find_candidate_neighbourhoods(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> Pinned:
    """Return the `neighbourhood` of each `node` with an LSH forest or prefix filter candidate."""

    def build_neighbourhoods(edges: DataFrame) -> Pinned:
        return connected_components(edges).renamed(node="id", neighbourhood="component")

    lsh_edges, dense_nodes = search_forest(nodes, similarity)
    lsh_groups = build_neighbourhoods(lsh_edges)
    dense_groups = lookup(dense_nodes, lsh_groups, "node")
    dense_groups = pin_as_table(
        dense_groups.withColumn("neighbourhood", F.coalesce("neighbourhood", "node"))
    )
    if not dense_groups.count:
        return lsh_groups
    members = pin_as_table(_join_member_texts(texts, nodes, dense_groups)).rows
    prefix_edges = pin_as_table(find_prefix_edges(members, similarity))
    return (
        build_neighbourhoods(lsh_groups.rows.union(prefix_edges.rows))
        if prefix_edges.count
        else lsh_groups
    )


def _join_member_texts(
    texts: DataFrame, nodes: DataFrame, neighbourhoods: Pinned
) -> DataFrame:
    """Add `n_shingles` and one representative `text` to each row of `node` and `neighbourhood`."""
    members = lookup(
        nodes.select(*_ROW_KEY, "node", "n_shingles"), neighbourhoods, "node", "inner"
    )
    members = lookup(
        texts, members, _ROW_KEY, "inner", match_nulls=True
    ).dropDuplicates(["node"])
    return members.withColumn("text", sanitise_text("text")).drop(*_ROW_KEY)
