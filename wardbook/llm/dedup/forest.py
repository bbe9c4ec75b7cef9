"""An LSH forest (Bawa, Condie and Ganesan, 2005), with each tree stored as sorted labels.

Sorting a tree's labels makes shingle sets with a long common prefix adjacent. A region consists of
the sets that share a prefix, and its depth adapts to the local density: it uses the shortest prefix
shared by at most `REGION_SIZE` sets. Candidate pairs are sets in the same region and, across region
boundaries, each set and its nearest neighbours by longest common prefix.

The deeper a region, the more likely it is to exclude a similar set. A set whose region exceeds the
reliable depth in any tree is reported as a dense node, so that it can fall back to exact search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.dedup.minhash import LABEL_DIGITS, TREES, Similarity
from wardbook.llm.support.arrays import byte_parts, component_labels
from wardbook.llm.support.workers import prepare_workers
from wardbook.operators.pinning import pin_as_table

REGION_SIZE = 32

_NEAREST_NEIGHBOURS = 2
# Allowed false negative rate for a pair exactly at the threshold; roughly that of the sketches.
_MISS_PROBABILITY = 2e-5
_SORT_COLUMNS = ("tree", "label", "node")
_SCAN_SCHEMA = "tree int, label long, node long, sketch binary, neighbour long"
_DIGIT_VALUES = np.array([256**digit for digit in range(LABEL_DIGITS)], np.uint64)


def search_forest(
    signatures: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return candidate edges and dense nodes for rows of `node`, `labels` and `sketch`.

    Candidates are filtered by sketch in the task that finds them, and each set emits about one edge
    per tree, regardless of how many candidates it has. The trees are range-partitioned, which keeps
    partitions balanced even when labels are skewed. The few boundary rows of each partition are
    rescanned per tree, so that candidate pairs spanning two partitions are not missed.
    """
    prepare_workers(signatures.sparkSession)
    scan = partial(_scan, similarity)
    entries = signatures.select(
        F.posexplode("labels").alias("tree", "label"), "node", "sketch"
    )
    partition_scan = pin_as_table(
        entries.orderBy(*_SORT_COLUMNS).mapInArrow(scan, _SCAN_SCHEMA)
    ).rows
    boundary = partition_scan.filter("neighbour IS NULL").drop("neighbour")
    boundary_scan = (
        boundary.repartition("tree")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(scan, _SCAN_SCHEMA)
    )
    edges = partition_scan.union(pin_as_table(boundary_scan).rows).select(
        "node", "neighbour"
    )
    dense_nodes = edges.filter("node = neighbour").select("node").distinct()
    return edges.filter("node <> neighbour"), dense_nodes


def reliable_depth(similarity: Similarity) -> int:
    """Return the maximum prefix length that similar sets almost certainly share in some tree."""
    collision_prob = (similarity.min_percent / 100) ** np.arange(1, LABEL_DIGITS + 1)
    return int(np.sum((1 - collision_prob) ** TREES <= _MISS_PROBABILITY))


def _scan(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's edges, then its first and last entries with a null `neighbour`."""
    head, tail, n_seen = None, None, 0
    for batch in batches:
        entries = batch if tail is None else pa.concat_batches([tail, batch])
        if n_seen < REGION_SIZE:
            head = entries[:REGION_SIZE]
        tail = entries[max(len(entries) - REGION_SIZE, 0) :]
        n_seen = n_seen + len(batch)
        nodes, neighbours = _find_candidate_edges(entries, similarity)
        null_columns = {
            field.name: pa.nulls(len(nodes), field.type) for field in entries.schema
        }
        yield pa.record_batch(null_columns | {"node": nodes, "neighbour": neighbours})
    if n_seen:
        boundary = pa.concat_batches(
            [head, tail[max(len(head) + len(tail) - n_seen, 0) :]]
        )
        null_neighbours = {"neighbour": pa.nulls(len(boundary), pa.int64())}
        yield pa.record_batch(
            dict(zip(boundary.column_names, boundary.columns)) | null_neighbours
        )


def _find_candidate_edges(
    entries: pa.RecordBatch, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of the edges among sorted entries, plus a self-loop per dense node."""
    trees, labels, nodes = (entries[name].to_numpy() for name in _SORT_COLUMNS)
    sketches = (
        byte_parts(entries["sketch"])[1].view(np.uint64).reshape(len(entries), -1)
    )
    left, right = candidate_pairs(trees, labels)
    passes_filter = similarity.may_be_alike(
        sketches.take(left, axis=0), sketches.take(right, axis=0)
    )
    roots = component_labels(len(nodes), left[passes_filter], right[passes_filter])
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    has_edge = min_nodes[roots] != nodes
    dense_nodes = nodes[_region_depths(trees, labels) > reliable_depth(similarity)]
    return np.append(nodes[has_edge], dense_nodes), np.append(
        min_nodes[roots[has_edge]], dense_nodes
    )


def candidate_pairs(
    trees: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the candidate pairs among entries sorted by tree and label."""
    depths = _region_depths(trees, labels)
    left, right = [], []
    for distance in range(1, REGION_SIZE):
        min_prefix_len = depths[distance:] if distance > _NEAREST_NEIGHBOURS else 0
        left.append(
            np.flatnonzero(_common_prefix(trees, labels, distance) >= min_prefix_len)
        )
        right.append(left[-1] + distance)
    return np.concatenate(left), np.concatenate(right)


def _region_depths(trees: np.ndarray, labels: np.ndarray) -> np.ndarray:
    # A region must be deeper than any prefix shared by more than REGION_SIZE entries.
    prefix_lengths = np.full(len(labels) + REGION_SIZE, -1)
    prefix_lengths[REGION_SIZE : len(labels)] = _common_prefix(
        trees, labels, REGION_SIZE
    )
    return sliding_window_view(prefix_lengths, REGION_SIZE + 1).max(axis=1) + 1


def _common_prefix(trees: np.ndarray, labels: np.ndarray, distance: int) -> np.ndarray:
    """Count the leading digits shared by entries `distance` apart, or -1 if their trees differ."""
    diff_bits = (labels[distance:] ^ labels[:-distance]).view(np.uint64)
    prefix_lengths = LABEL_DIGITS - np.searchsorted(_DIGIT_VALUES, diff_bits, "right")
    return np.where(trees[distance:] == trees[:-distance], prefix_lengths, -1)
