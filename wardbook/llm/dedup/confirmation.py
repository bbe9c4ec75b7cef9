"""Verify near-duplicate edges within each neighbourhood by comparing full shingle sets.

A neighbourhood is a connected component of the candidate graph. Every edge within it is accounted
for, whether or not it was a candidate pair. Pairs are never materialised as rows: each task
compares a block of texts in memory and returns one row per text with the root of its component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.llm.dedup.minhash import Similarity
from wardbook.llm.support.arrays import component_labels
from wardbook.llm.support.columns import shuffle_partitions
from wardbook.llm.support.workers import map_texts
from wardbook.operators.graphs import connected_components
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, pin_as_table

_MIN_TEXTS_PER_BLOCK = 4
_MAX_TEXTS_PER_BLOCK = 512
_RANDOM_ANCHORS = 8


def find_verified_components(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> Pinned:
    """Return node `id` and `component` for rows of `neighbourhood`, `node`, `n_shingles`, `text`.

    Nodes missing from the result have no edges. A neighbourhood larger than `block_bytes` is
    hash-partitioned into blocks, with a few anchors replicated to every block. This connects near
    duplicates of one text in linear time, and only members that could connect two components are
    compared across blocks.
    """
    weight = F.greatest(
        F.octet_length("text") / block_bytes, F.lit(1 / _MAX_TEXTS_PER_BLOCK)
    )
    weight = F.least(weight, F.lit(1 / _MIN_TEXTS_PER_BLOCK))
    members = pin_as_table(members.withColumn("weight", weight)).rows
    neighbourhood_stats = members.groupBy("neighbourhood").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("weight")).alias("blocks"),
        F.min("n_shingles").alias("fewest_shingles"),
        F.min_by("node", "n_shingles").alias("shortest"),
    )
    multi_block_stats = pin_as_table(neighbourhood_stats.filter("blocks > 1"))
    members = lookup(members, multi_block_stats, "neighbourhood")

    is_anchor = F.expr(
        f"node = shortest OR pmod(xxhash64(node, 1), members) < {_RANDOM_ANCHORS}"
    )
    block_ids = F.when(is_anchor, all_block_ids("blocks")).otherwise(
        F.array(assign_block_id("blocks"))
    )
    block_members = members.select("*", F.explode(block_ids).alias("block"))
    block_members = block_members.withColumns(
        {"is_anchor": is_anchor, "is_probe": F.lit(True)}
    )
    block_edges = pin_as_table(_compare(block_members, ["block"], similarity))
    if not multi_block_stats.count:
        return block_edges.renamed(id="node", component="root")

    components = connected_components(block_edges.rows)
    roots = components.renamed(node="id", root="component")
    multi_block_members = lookup(members.filter("blocks > 1"), roots, "node", "inner")
    candidates = pin_as_table(_prune_candidates(multi_block_members, similarity))
    if not candidates.count:
        return components
    edges = components.rows.union(_across_blocks(candidates.rows, similarity))
    return connected_components(edges.filter("id <> component"))


def _prune_candidates(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one.

    This filters out, in linear time, the many pages that share a template but not their content.
    `is_probe` flags members that still need to be compared with the rest. In a large component (a
    `crowd`, one that exceeds a block), only members that could match another large component are
    probes, because an edge to a smaller component is found from the smaller side.
    """

    def can_meet_threshold(max_overlap: Column) -> Column:
        min_missing = F.greatest(F.col("fewest_shingles") - max_overlap, F.lit(0))
        return 100 * max_overlap >= similarity.min_percent * (
            F.col("n_shingles") + min_missing
        )

    component_weights = members.groupBy("root").agg(F.sum("weight").alias("weight"))
    large_components = component_weights.filter("weight > 1").selectExpr(
        "root", "root AS crowd"
    )
    members = lookup(members, large_components, "root")

    join_keys = ["neighbourhood", "shingle"]
    shingles = map_texts(
        members.sparkSession, similarity.shingle_lists, "text", "array<long>"
    )
    postings = members.withColumn("shingle", F.explode(shingles)).select(
        *join_keys, "root", "crowd", "node"
    )
    shingle_stats = postings.groupBy(*join_keys).agg(
        F.expr("min(root) < max(root) AS in_several_groups"),
        F.expr("min(crowd) < max(crowd) AS in_several_crowds"),
    )
    overlap_counts = (
        lookup(postings, shingle_stats.filter("in_several_groups"), join_keys, "inner")
        .groupBy("node")
        .agg(
            *alias_columns(
                with_groups=F.count("*"), with_crowds=F.count_if("in_several_crowds")
            )
        )
    )
    is_large = F.isnotnull("crowd")
    flags = alias_columns(
        in_crowd=is_large, is_probe=~is_large | can_meet_threshold(F.col("with_crowds"))
    )
    candidates = members.join(overlap_counts, "node").filter(
        can_meet_threshold(F.col("with_groups"))
    )
    return candidates.select("neighbourhood", "root", "node", "text", "weight", *flags)


def _across_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each neighbourhood's probes with all its members, using a grid of blocks.

    One component, the `core`, emits no probes, since the other components' probes are already
    compared with it. If there are large components, the core must be one of them, because they rely
    on probes from the smaller components to find the edges between the two.
    """
    probe_weight = F.when(F.col("is_probe"), F.col("weight")).otherwise(0.0)
    component_stats = members.groupBy("neighbourhood", "root", "in_crowd").agg(
        *alias_columns(weight=F.sum("weight"), probing=F.sum(probe_weight))
    )
    core = F.max(F.struct("in_crowd", "probing", "root"))
    grid_shapes = component_stats.groupBy("neighbourhood").agg(
        core["root"].alias("core"),
        F.ceil(F.sum("probing") - core["probing"]).alias("rows"),
        F.ceil(F.sum("weight")).alias("columns"),
    )
    grid_members = lookup(
        members, grid_shapes.filter("rows > 0"), "neighbourhood", "inner"
    )
    probe_cells = alias_columns(
        row=assign_block_id("rows"), column=F.explode(all_block_ids("columns"))
    )
    target_cells = alias_columns(
        row=F.explode(all_block_ids("rows")), column=assign_block_id("columns")
    )
    probes = grid_members.filter("is_probe AND root <> core").select("*", *probe_cells)
    targets = grid_members.withColumn("is_probe", F.lit(False)).select(
        "*", *target_cells
    )
    grid = probes.union(targets).withColumn("is_anchor", F.lit(False))
    return _compare(grid, ["row", "column"], similarity)


def assign_block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _compare(members: DataFrame, block: list[str], similarity: Similarity) -> DataFrame:
    """Return each `node` with its component's `root` in each block, preferring anchors as roots."""

    def cluster_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_anchor", "descending"), ("node", "ascending")])
        probe_idx = np.flatnonzero(table["is_probe"].to_numpy())
        nodes = table["node"].to_numpy()
        left, right = np.nonzero(
            similarity.alike(table["text"].combine_chunks(), probe_idx)
        )
        roots = component_labels(len(nodes), probe_idx[left], right)
        return pa.table({"node": nodes, "root": nodes[roots]})

    keys = ["neighbourhood", *block]
    blocks = members.select(*keys, "node", "text", "is_anchor", "is_probe")
    partitioned = blocks.repartition(shuffle_partitions(members.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(
        cluster_block, "node long, root long"
    )
