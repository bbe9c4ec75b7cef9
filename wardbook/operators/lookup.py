"""Skew-aware joins from a large DataFrame to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.pinning import Pinned, checkpoint, pin

_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 4
# A key is frequent if it holds more than 1/N of the rows, so there are fewer than N frequent keys.
_MAX_FREQUENT_KEYS = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame | Pinned,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table` (left, inner, semi or anti), with the columns of `rows` first.

    The table is materialized and sized, then broadcast if it is small enough. Otherwise both sides
    are shuffled, and each hot key is salted in proportion to its frequency. Detecting hot keys
    takes an extra scan of the join keys. If `rows` is the result of other joins, pass the source
    DataFrame as `keys_from` to avoid recomputing those joins for that scan.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    table = table if isinstance(table, Pinned) else pin(table)
    if table.fits_broadcast:
        return join_on(rows, F.broadcast(table.rows), join_keys, how, match_nulls)
    hot_keys = FrequentKeys(rows if keys_from is None else keys_from, join_keys)
    salted_dfs = hot_keys.with_one_salt(rows), hot_keys.with_every_salt(
        table.rows
    ).hint("merge")
    return join_on(*salted_dfs, [*join_keys, "_salt"], how, match_nulls).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on `keys`, keeping the left key columns. The join is null-safe by default."""
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


class FrequentKeys:
    """Hashes and relative frequencies of a DataFrame's hot keys, used to salt skewed joins.

    Frequencies are estimated from a sample, which affects partitioning but never the join result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.ceil(F.col("_share") * num_partitions * _SLICES_PER_PARTITION)
        self._salts = F.coalesce(num_salts, F.lit(1))

        sample_df = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        key_counts_df = sample_df.groupBy(self._hash.alias("_key_hash")).count()
        share = F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
        is_frequent = (F.col("count") > 1) & (F.col("_share") > 1 / _MAX_FREQUENT_KEYS)
        frequent_df = (
            key_counts_df.withColumn("_share", share).filter(is_frequent).drop("count")
        )
        self._hot_keys = checkpoint(frequent_df.filter(self._salts > 1))

    def with_one_salt(self, rows: DataFrame) -> DataFrame:
        """Salt by partition id, which is stable across task retries and also spreads duplicates."""
        return self._with_salt(rows, F.spark_partition_id() % self._salts)

    def with_every_salt(self, table: DataFrame) -> DataFrame:
        return self._with_salt(table, F.explode(F.sequence(F.lit(0), self._salts - 1)))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(self._hot_keys), self._hash == F.col("_key_hash"), "left"
        )
        return joined_df.select(*rows.columns, salt.alias("_salt"))
