"""Iterative graph traversal to any depth. Each iteration is materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, pin_as_table


def connected_components(edges: DataFrame) -> Pinned:
    """Label each `id` in a two-column edge list with the minimum id of its `component`.

    Each vertex points to the smallest id it is known to be connected to. Each iteration compresses
    paths until every vertex points to a root. Edges within a component are then dropped, and each
    remaining edge attaches its larger root to the smaller one. The number of roots with remaining
    edges halves at least every two iterations.
    """
    edges = pin_as_table(edges.toDF("a", "b")).rows
    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS id", "least(a, b) AS component"
    )
    while True:
        parents_df = candidates_df.groupBy("id").agg(
            F.min("component").alias("component")
        )
        roots = _compress_paths(pin_as_table(parents_df))
        root_edges_df = _follow_pointers(
            _follow_pointers(edges, roots, "a"), roots, "b", keys_from=edges
        )
        remaining_edges = pin_as_table(root_edges_df.filter("a <> b"))
        if not remaining_edges.count:
            return roots
        edges = remaining_edges.rows
        candidates_df = roots.rows.union(
            edges.selectExpr("greatest(a, b)", "least(a, b)")
        )


def _compress_paths(pointers: Pinned) -> Pinned:
    while True:
        df = pointers.rows
        for _ in range(_hops_per_pass(pointers)):
            df = _follow_pointers(
                df.withColumn("before", F.col("component")), pointers, "component"
            )
        compressed = pin_as_table(df, moving=F.count_if(F.expr("component < before")))
        pointers = compressed.renamed(id="id", component="component")
        if not compressed.metrics["moving"]:
            return pointers


def _hops_per_pass(pointers: Pinned) -> int:
    """Return the hops per pass. With a broadcast table, extra hops save passes without shuffles."""
    return 3 if pointers.fits_broadcast else 1


def _follow_pointers(
    rows: DataFrame, pointers: Pinned, column: str, keys_from: DataFrame | None = None
) -> DataFrame:
    targets = pointers.renamed(**{column: "id", "_target": "component"})
    joined_df = lookup(rows, targets, column, "inner", keys_from=keys_from)
    return joined_df.drop(column).withColumnRenamed("_target", column)


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Given unique ids and their successors, return each `id` with its `end` and `ends_in_loop`.

    `end` is the first reachable id with no successor or, if the chain enters a cycle, the minimum
    id in that cycle. Pointer jumping at least doubles the distance traversed in each iteration.
    """
    initial_paths_df = successors.toDF("id", "end").selectExpr(
        "*", "id AS lowest", "true AS is_open"
    )
    paths = pin_as_table(initial_paths_df)
    depth, unresolved_count = 1, paths.count
    while unresolved_count:
        next_hops = paths.renamed(end="id", next_end="end", next_lowest="lowest")
        df, num_hops = paths.rows, _hops_per_pass(paths)
        for _ in range(num_hops):
            df = lookup(df, next_hops, "end").selectExpr(
                "id",
                "coalesce(next_end, `end`) AS `end`",
                "least(lowest, next_lowest) AS lowest",
                "next_end IS NOT NULL AS is_open",
            )
        paths = pin_as_table(df, open=F.count_if("is_open"))
        depth *= num_hops + 1
        # If no path terminated, the rest all enter cycles, which are fully traversed at this depth.
        if paths.metrics["open"] == unresolved_count and depth >= unresolved_count:
            break
        unresolved_count = paths.metrics["open"]
    return lookup(
        paths.rows, paths.renamed(end="id", loop_lowest="lowest"), "end"
    ).selectExpr(
        "id", "coalesce(loop_lowest, `end`) AS `end`", "is_open AS ends_in_loop"
    )
