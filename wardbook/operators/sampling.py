"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import integer_divide
from wardbook.operators.lookup import lookup


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / `one_in`) rows from each stratum of n rows; add `stratum_size` and `drawn`.

    Each row's unique id is hashed, and the rows with the lowest hashes are selected. In a large
    stratum the cutoff hash is close to its expected value, so hashes are counted in buckets that
    halve in width towards that value. Buckets below the cutoff are selected in full. Only the
    bucket containing the cutoff is sorted, and it holds about sqrt(n) rows.
    """
    expected_cutoff = 2.0**64 / one_in - 2.0**63
    distance = F.col("_lot").cast("double") - expected_cutoff
    hashed_df = df.withColumn("_lot", F.xxhash64(id_col, F.lit(seed))).withColumn(
        "_zone", (F.signum(distance) * F.log2(F.abs(distance) + 1)).cast("int")
    )
    stratum_window = Window.partitionBy(stratum_col)
    running_count = F.sum("count").over(stratum_window.orderBy("_zone"))
    cutoffs_df = (
        hashed_df.groupBy(stratum_col, "_zone")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "through": running_count,
            }
        )
        .withColumn(
            "drawn", integer_divide(F.col("stratum_size") + (one_in - 1), one_in)
        )
        .withColumn("_from_cut_zone", F.expr("drawn - (through - count)"))
        .filter("_from_cut_zone BETWEEN 1 AND count")
        .selectExpr(
            stratum_col, "stratum_size", "drawn", "_zone AS _cut_zone", "_from_cut_zone"
        )
    )
    # Each row below the cutoff bucket gets its own window partition, so it always ranks first.
    rank_window = Window.partitionBy(
        stratum_col, F.when(F.expr("_zone < _cut_zone"), F.col(id_col))
    )
    return (
        lookup(hashed_df, cutoffs_df, stratum_col, "inner", match_nulls=True)
        .filter("_zone <= _cut_zone")
        .withColumn("_place", F.row_number().over(rank_window.orderBy("_lot", id_col)))
        .filter("_place <= _from_cut_zone")
        .select(*df.columns, "stratum_size", "drawn")
    )
