"""Compact lookups of integer columns by a wide key, broadcasting key hashes instead of keys."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, broadcast_limit, pin

_KEYS_PER_BUCKET = 64
# Per-bucket overhead in the join's hash table, excluding the array elements.
_BYTES_PER_BUCKET = 64
_BYTES_PER_ARRAY = 32
_BYTES_PER_NUMBER = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}


def packed_lookup(rows: DataFrame, table: Pinned, key: str) -> DataFrame:
    """Add the integer columns of `table`, which must have one row per key in `rows`, even null.

    The table is packed into short arrays of hashes and values, up to the broadcast limit. Because
    every key is present, a hash identifies a key exactly unless two keys in the table collide.
    On any collision, all rows fall back to `lookup`. So do rows whose buckets exceed the limit.
    """
    value_types = {name: dtype for name, dtype in table.rows.dtypes if name != key}
    bucket_bytes = _BYTES_PER_BUCKET + sum(
        _BYTES_PER_ARRAY + _KEYS_PER_BUCKET * _BYTES_PER_NUMBER[dtype]
        for dtype in ("bigint", *value_types.values())
    )
    num_buckets = table.count // _KEYS_PER_BUCKET + 1
    max_buckets = broadcast_limit(rows.sparkSession) // bucket_bytes
    if max_buckets <= 0:
        return lookup(rows, table, key, match_nulls=True)

    key_hash = _hash(key)
    bucket = F.pmod(key_hash, F.lit(num_buckets))
    is_broadcast = bucket < max_buckets
    array_cols = {name: f"_packed_{name}" for name in value_types}
    packed = pin(
        table.rows.filter(is_broadcast)
        .groupBy(bucket.alias("_bucket"))
        .agg(
            F.collect_list(F.struct(key_hash.alias("_hash"), *value_types)).alias(
                "_entries"
            )
        )
        .select(
            "_bucket", *(F.col("_entries")[name] for name in ("_hash", *value_types))
        )
        .toDF("_bucket", "_hashes", *array_cols.values()),
        clashes=F.count_if(F.size(F.array_distinct("_hashes")) < F.size("_hashes")),
    )
    if packed.metrics["clashes"]:
        return lookup(rows, table, key, match_nulls=True)

    def join_packed_values(df: DataFrame) -> DataFrame:
        index = F.array_position("_hashes", key_hash).cast("int") - 1
        joined_df = df.join(
            F.broadcast(packed.rows), bucket == F.col("_bucket"), "left"
        )
        value_cols = (
            F.get(array, index).alias(name) for name, array in array_cols.items()
        )
        return joined_df.select(*rows.columns, *value_cols)

    if num_buckets <= max_buckets:
        return join_packed_values(rows)
    overflow_table = replace(table, rows=table.rows.filter(~is_broadcast))
    fallback_df = lookup(
        rows.filter(~is_broadcast), overflow_table, key, match_nulls=True
    )
    return join_packed_values(rows.filter(is_broadcast)).unionByName(fallback_df)


def _hash(key: str) -> Column:
    return F.xxhash64(key)
