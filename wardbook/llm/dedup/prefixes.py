"""Exact candidate generation by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Order each set's shingles by ascending document frequency. Two similar sets overlap so much that
their rarest shared shingle must fall in the prefix of both. Boilerplate sorts last, so pages that
share little else are never compared. Candidate pairs are pruned only by upper bounds on their
overlap, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.llm.dedup.confirmation import all_block_ids, assign_block_id
from wardbook.llm.dedup.minhash import Similarity
from wardbook.llm.support.arrays import (
    byte_parts,
    list_parts,
    component_labels,
    parent_indices,
    ranges,
)
from wardbook.llm.support.columns import shuffle_partitions
from wardbook.llm.support.workers import map_texts
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import pin_as_table

_SETS_PER_BLOCK = 128
_PROBE_BATCH_SIZE = 256


def find_prefix_edges(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate edges that connect any two neighbourhoods with similar members.

    `members` has `neighbourhood`, `node`, `n_shingles` and `text`, and is scanned more than once.
    """
    parities = map_texts(members.sparkSession, similarity.parities, "text", "binary")
    node_parities = members.select("node", parities.alias("parities"))
    blocks = _build_candidate_blocks(
        pin_as_table(_prefix_shingles(members, similarity)).rows, node_parities
    )
    return blocks.mapInArrow(
        partial(_generate_edges, similarity), "neighbourhood long, other long"
    )


def _prefix_shingles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per `shingle` in each member's prefix.

    A prefix shingle could be the rarest one shared with a similar member of another neighbourhood.
    If it is, `most_shared` bounds their overlap: that shingle plus the member's more frequent ones.
    """
    shingles = map_texts(
        members.sparkSession, similarity.shingle_lists, "text", "array<long>"
    )
    postings = members.withColumn("shingle", F.explode(shingles)).drop("text")
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.expr("min(neighbourhood) < max(neighbourhood) AS in_several"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        lookup(
            postings,
            doc_frequencies.filter("in_several").drop("in_several"),
            "shingle",
            "inner",
        )
        .withColumn("most_shared", F.row_number().over(frequency_window).cast("long"))
        .filter(
            100 * F.col("most_shared") >= similarity.min_percent * F.col("n_shingles")
        )
        .drop("holders")
    )


def _build_candidate_blocks(prefixes: DataFrame, node_parities: DataFrame) -> DataFrame:
    """Partition each prefix shingle's members into a grid of blocks of `probes` and `targets`.

    The neighbourhood with the most such members (`core`) emits no probes, since probes from the
    others already cover it. This avoids comparing a large cluster of near-duplicates with itself.
    """
    counts = prefixes.groupBy("shingle", "neighbourhood").count()
    grid_shapes = counts.groupBy("shingle").agg(
        F.max(F.struct("count", "neighbourhood"))["neighbourhood"].alias("core"),
        F.ceil((F.sum("count") - F.max("count")) / _SETS_PER_BLOCK).alias("rows"),
        F.ceil(F.sum("count") / _SETS_PER_BLOCK).alias("columns"),
    )
    joined = lookup(prefixes, grid_shapes.filter("rows > 0"), "shingle", "inner")
    joined = lookup(joined, node_parities, "node", "inner", keys_from=prefixes)
    entry = F.struct("neighbourhood", "n_shingles", "most_shared", "parities")
    probe_cols = alias_columns(
        row=assign_block_id("rows"),
        column=F.explode(all_block_ids("columns")),
        probe=entry,
    )
    target_cols = alias_columns(
        row=F.explode(all_block_ids("rows")),
        column=assign_block_id("columns"),
        target=entry,
    )
    probes = joined.filter("neighbourhood <> core").select("shingle", *probe_cols)
    grid = probes.unionByName(
        joined.select("shingle", *target_cols), allowMissingColumns=True
    )
    block_keys = ["shingle", "row", "column"]
    repartitioned = grid.repartition(shuffle_partitions(grid.sparkSession), *block_keys)
    aggregations = alias_columns(
        probes=F.collect_list("probe"), targets=F.collect_list("target")
    )
    return repartitioned.groupBy(*block_keys).agg(*aggregations).drop(*block_keys)


def _generate_edges(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect each probe's neighbourhood to those of its candidate targets."""
    for batch in batches:
        probe_offsets, probes = list_parts(batch["probes"])
        target_offsets, targets = list_parts(batch["targets"])
        block_indices = parent_indices(probe_offsets)
        target_starts = target_offsets[block_indices]
        target_counts = np.diff(target_offsets)[block_indices]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_indices = np.arange(
                start, min(start + _PROBE_BATCH_SIZE, len(probes))
            )
            left = probes.take(np.repeat(probe_indices, target_counts[probe_indices]))
            right = targets.take(
                ranges(target_starts[probe_indices], target_counts[probe_indices])
            )
            edges = _stack_pair_field("neighbourhood", left, right)[
                :, _candidate_pair_mask(left, right, similarity)
            ]
            ids, inverse = np.unique(edges, return_inverse=True)
            roots = ids[component_labels(len(ids), *inverse.reshape(edges.shape))]
            is_non_root = ids != roots
            yield pa.record_batch(
                {"neighbourhood": ids[is_non_root], "other": roots[is_non_root]}
            )


def _candidate_pair_mask(
    left: pa.StructArray, right: pa.StructArray, similarity: Similarity
) -> np.ndarray:
    """Return a mask that keeps every similar pair compared on its rarest shared shingle."""
    left_bits, right_bits = (
        byte_parts(side.field("parities"))[1] for side in (left, right)
    )
    diff_counts = np.bitwise_count((left_bits ^ right_bits).view(np.uint64)).reshape(
        len(left), -1
    )
    total_sizes = _stack_pair_field("n_shingles", left, right).sum(axis=0)
    parity_bound = (total_sizes - diff_counts.sum(axis=1, dtype=np.int64)) // 2
    max_overlap = np.minimum(
        parity_bound, _stack_pair_field("most_shared", left, right).min(axis=0)
    )
    return 100 * max_overlap >= similarity.min_percent * (total_sizes - max_overlap)


def _stack_pair_field(
    field: str, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    return np.stack([side.field(field).to_numpy() for side in (left, right)])
