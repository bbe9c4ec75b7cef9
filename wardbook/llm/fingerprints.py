"""Build and compare Merkle trees of documents using only built-in Spark functions.

A paragraph is one line of text. A section ends at a blank line or at a paragraph selected by its
hash (one in eight), which keeps the tree balanced for texts without blank lines. Boundaries are
content-defined, so an insertion leaves the other sections unchanged.

    tree: struct<hash, sections: array<struct<hash, size, paragraphs: array<struct<hash, size>>>>>

Hashes are hex-encoded SHA-256. Sizes are in code points, including one per line terminator.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column, alias_columns
from wardbook.llm.support.columns import let, sanitise_text

_HASH_LENGTH = 64
_SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: ColumnOrName) -> Column:
    """Build a text's Merkle tree, treating null as empty. Roots match exactly when the texts do."""
    paragraphs = F.transform(F.split(sanitise_text(text), "\n"), _paragraph_node)
    sections = F.transform(let(paragraphs, _split_into_sections), _section_node)
    return let(
        sections,
        lambda nodes: F.struct(
            *alias_columns(hash=_hash_children("D", nodes), sections=nodes)
        ),
    )


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's `tree` and its root hash as `fingerprint`, replacing columns of these names.

    Rows are hashed independently, including duplicates, so there is no shuffle.
    """
    return docs.withColumn("tree", merkle_tree(text)).withColumn(
        "fingerprint", F.col("tree.hash")
    )


def tree_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the size-weighted Jaccard similarity of two trees' paragraphs, from 0 to 1.

    Each distinct paragraph counts once, regardless of position. Equal roots short-circuit to 1.
    """
    left, right = as_column(left), as_column(right)

    def weighted_jaccard(leaves: Column) -> Column:
        intersection = F.array_intersect(leaves[0], leaves[1])
        union = F.array_union(leaves[0], leaves[1])
        return _total_leaf_size(intersection) / _total_leaf_size(union)

    similarity = let(
        F.array(_encoded_leaves(left), _encoded_leaves(right)), weighted_jaccard
    )
    return F.when(left["hash"] == right["hash"], 1.0).otherwise(similarity)


def diff_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two DataFrames of `doc_id` and `tree`.

    Each row has `doc_id`, `change`, and the zero-based `start` and `length` of a paragraph that was
    "removed" from the old text or "added" in the new one. Only differing subtrees are expanded, so
    work below the roots scales with the edits. Moved paragraphs are not reported, and a document
    present on only one side is removed or added in full. Duplicate rows count once; different texts
    that share an ID, including null, are pooled for comparison.
    """
    sides = [
        trees.select(
            "doc_id", F.lit(change).alias("change"), "tree.hash", "tree.sections"
        )
        for trees, change in ((old, "removed"), (new, "added"))
    ]
    roots = sides[0].union(sides[1]).dropDuplicates(["doc_id", "change", "hash"])
    nodes = _unmatched_nodes(
        roots.withColumns({"root": F.col("hash"), "start": F.lit(0)})
    )
    for level in ("sections", "paragraphs"):
        nodes = _unmatched_nodes(_explode_children(nodes, level))
    return nodes.selectExpr("doc_id", "change", "start", "size - 1 AS length")


def _paragraph_node(line: Column) -> Column:
    size = F.length(line).cast("long") + 1
    return F.struct(
        *alias_columns(hash=F.sha2(F.concat(F.lit("P"), line), 256), size=size)
    )


def _split_into_sections(paragraphs: Column) -> Column:
    n_paragraphs = F.size(paragraphs)

    def is_section_end(pos: Column) -> Column:
        node = F.element_at(paragraphs, pos)
        return (
            (pos == n_paragraphs)
            | (node["size"] == 1)
            | (node["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def split_at(ends: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0)) + 1
            return F.transform(
                F.sequence(start, end), lambda k: F.element_at(paragraphs, k)
            )

        return F.transform(ends, slice_section)

    return let(F.filter(F.sequence(F.lit(1), n_paragraphs), is_section_end), split_at)


def _section_node(paragraphs: Column) -> Column:
    size = F.aggregate(
        paragraphs["size"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return F.struct(
        *alias_columns(
            hash=_hash_children("S", paragraphs), size=size, paragraphs=paragraphs
        )
    )


def _hash_children(level_prefix: str, children: Column) -> Column:
    """Hash the child hashes, prefixed so a text made of hashes cannot collide with an inner node."""
    return F.sha2(F.concat_ws("", F.lit(level_prefix), children["hash"]), 256)


def _encoded_leaves(tree: Column) -> Column:
    """Concatenate each leaf's hash and size, since set operations are only fast on atomic types."""
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    return F.transform(
        paragraphs, lambda leaf: F.concat(leaf["hash"], leaf["size"].cast("string"))
    )


def _total_leaf_size(leaves: Column) -> Column:
    return F.aggregate(
        leaves,
        F.lit(0).cast("long"),
        lambda acc, leaf: acc + F.substr(leaf, F.lit(_HASH_LENGTH + 1)).cast("long"),
    )


def _unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Match added and removed nodes one-to-one on `doc_id` and `hash`, and return the rest."""
    hash_window = Window.partitionBy("doc_id", "hash")
    n_added = F.count_if(F.col("change") == "added").over(hash_window)
    n_pairs = F.least(n_added, F.count("*").over(hash_window) - n_added)
    rank = F.row_number().over(hash_window.orderBy("change", "root", "start"))
    rank_in_side = F.when(F.col("change") == "added", rank).otherwise(rank - n_added)
    return nodes.withColumn("unmatched", rank_in_side > n_pairs).filter("unmatched")


def _explode_children(nodes: DataFrame, level: str) -> DataFrame:
    parent_keys = ["doc_id", "change", "root", "start"]
    children = nodes.select(*parent_keys, F.posexplode(level)).select(
        *parent_keys, "pos", "col.*"
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*parent_keys).orderBy("pos")
    )
    return children.withColumn(
        "start", F.col("start") + cumulative_size - F.col("size")
    )
