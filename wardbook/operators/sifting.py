"""Joins with a low match rate, prefiltered with a Bloom filter to reduce shuffling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import Pinned, broadcast_limit

_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 3
# Upper-bound estimate of the size of a 64-bit word in a join hash table.
_BYTES_PER_WORD = 64


def split_by_bloom_filter(
    df: DataFrame, lookup_table: Pinned, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on `key`, without shuffling it.

    The lookup table's keys are broadcast as a Bloom filter of about two bytes per key, capped at
    the broadcast limit. If there are too many keys to fit, every row is a possible match.
    """
    max_words = broadcast_limit(df.sparkSession) // _BYTES_PER_WORD
    num_words = min(lookup_table.count // _KEYS_PER_WORD + 1, max_words)
    if lookup_table.count >= num_words * _MAX_KEYS_PER_WORD:
        return df, df.limit(0)

    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    mask = reduce(
        Column.bitwiseOR, (_bloom_bit_mask(key_hash, i) for i in range(_BITS_PER_KEY))
    )
    bloom_df = lookup_table.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.isnotnull(key) & F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def sparse_lookup(
    df: DataFrame, lookup_table: Pinned, key: str, how: str = "left"
) -> DataFrame:
    """Join like `lookup`, but shuffle only the rows that may have a match.

    `df` is scanned more than once, so it should already be materialised.
    """
    if lookup_table.fits_broadcast:
        return lookup(df, lookup_table, key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_table, key)
    joined_df = lookup(candidates_df, lookup_table, key, how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _bloom_bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
