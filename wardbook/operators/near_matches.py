"""Edit-distance similarity join that uses blocking to avoid comparing all pairs.

Two strings are within k edits if and only if they match a common pattern with k wildcard slots,
each matching zero or one character. For example, HOSPITAL and HOXPITL both match HO_PIT_L. All
strings sharing a pattern match each other, so each needs one edge, to the pattern's minimum id.

A string of length n matches about (2n)^k / k! patterns, nearly all of them unique to it. Slots are
therefore first assigned to coarse cells (position ranges) whose characters are masked, and the
coarse pattern serves as a blocking key. Small blocks are verified by pairwise edit distance. Only
large blocks are refined with narrower cells, until they are small or each slot has one position.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, checkpoint, pin

# Maximum slot placements in a small block. It scales with `size` because refinement costs more for
# long strings, especially repetitive ones, which can match the same pattern in many ways.
FEW_PLACEMENTS = "greatest(16, size DIV 2)"
_MIN_TEXTS_PER_TASK = 200


def near_match_links(texts: Pinned, within: Sequence[str], max_edits: int) -> DataFrame:
    """Return edges (`id`, `match_id`) to smaller ids whose text is within `max_edits` edits.

    Only rows with equal `within` columns can match, and `id` and `text` must each be unique in
    every such group. Each row is linked to its minimum matching id, if that is below its own id.
    Any two matching rows are connected, either directly or transitively.
    """
    if max_edits < 1:
        return texts.rows.selectExpr("id", "id AS match_id").limit(0)
    slots = range(max_edits)
    max_partitions = int(
        texts.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(max_partitions, 1 + texts.count // _MIN_TEXTS_PER_TASK)

    # takes_i flags whether slot i consumes a character of this text; cell_i is its cell index.
    placements = texts.rows.select("id", "text", *within).repartition(
        num_partitions, "id"
    )
    for slot in slots:
        placements = placements.selectExpr(
            "*", f"explode(array(0, 1)) AS takes_{slot}", f"0 AS cell_{slot}"
        )
    consumed_chars = " + ".join(f"takes_{slot}" for slot in slots)
    placements = placements.selectExpr(
        "*", f"length(text) - ({consumed_chars}) AS size"
    ).filter("size >= 0")

    max_length = texts.rows.agg(F.max(F.length("text"))).first()[0] or 0
    branching = {1: 16, 2: 4}.get(max_edits, 2)
    widths = [1]
    while widths[0] * branching**2 <= max_length:
        widths.insert(0, widths[0] * branching)

    edge_dfs, small_block_dfs = [], []
    for parent_width, width in pairwise([widths[0] * branching**2, *widths]):
        placements = _refine(placements, slots, width, parent_width // width)
        blocking_cols = [
            *within,
            "size",
            *(f"cell_{slot}" for slot in slots),
            _unmasked_text(slots, width),
        ]
        # A hash collision in a coarse pass only enlarges a block; the final pass is exact.
        pattern = F.xxhash64(*blocking_cols) if width > 1 else F.struct(*blocking_cols)
        placements = placements.withColumn("pattern", pattern)
        large_blocks = pin(
            placements.groupBy("pattern")
            .agg(
                *alias_columns(
                    match_id=F.min("id"), size=F.min("size"), placements=F.count("*")
                )
            )
            .filter(f"placements > {FEW_PLACEMENTS}")
            .select("pattern", "match_id")
        )
        small_block_ids_df = lookup(
            placements.select("pattern", "id"), large_blocks, "pattern", "anti"
        )
        ids = F.sort_array(F.collect_set("id")).alias("ids")
        small_block_dfs.append(
            small_block_ids_df.groupBy("pattern")
            .agg(ids)
            .filter("size(ids) > 1")
            .select("ids")
        )
        if not large_blocks.count:
            break
        placements = lookup(placements, large_blocks, "pattern", "inner")
        if width == 1:
            edge_dfs.append(placements.filter("match_id < id").select("id", "match_id"))
        else:
            placements = checkpoint(placements.drop("match_id"))
    edge_dfs.append(
        _match_within_groups(reduce(DataFrame.union, small_block_dfs), texts, max_edits)
    )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _match_within_groups(
    blocks_df: DataFrame, texts: Pinned, max_edits: int
) -> DataFrame:
    """Find matches within small blocks of `ids`, deduplicating candidate pairs across blocks."""
    candidates_df = (
        blocks_df.select("ids", F.posexplode("ids").alias("earlier", "id"))
        .selectExpr("id", "explode(slice(ids, 1, earlier)) AS match_id")
        .distinct()
    )
    pairs_df = candidates_df if texts.fits_broadcast else checkpoint(candidates_df)
    with_text_df = lookup(pairs_df, texts.renamed(id="id", text="text"), "id")
    match_texts = texts.renamed(match_id="id", other="text")
    text_pairs_df = lookup(with_text_df, match_texts, "match_id", keys_from=pairs_df)
    return text_pairs_df.filter(F.levenshtein("text", "other", max_edits) >= 0).select(
        "id", "match_id"
    )


def _refine(
    placements: DataFrame, slots: range, width: int, branching: int
) -> DataFrame:
    """Explode each slot's cell into narrower subcells, preserving slot order."""
    for slot in slots:
        start = f"cell_{slot} * {branching}"
        first_cell = f"greatest({start}, cell_{slot - 1})" if slot else start
        last_cell = f"least({start} + {branching - 1}, int(size DIV {width}))"
        subcells = F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        placements = placements.withColumn(f"cell_{slot}", subcells)
    return placements


def _unmasked_text(slots: range, width: int) -> Column:
    """Concatenate the substrings that do not depend on each slot's position within its cell."""
    substrings = [f"left(text, cell_0 * {width})"]
    for slot in slots:
        start = f"(cell_{slot} * {width} + {width - 1})"
        offset = " + ".join(f"takes_{index}" for index in range(slot + 1))
        end = f"cell_{slot + 1} * {width}" if slot + 1 in slots else "size"
        substrings.append(f"substring(text, {start} + {offset} + 1, {end} - {start})")
    return F.expr(f"concat({', '.join(substrings)})")
