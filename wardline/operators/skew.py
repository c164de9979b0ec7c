"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when a join reads both sides directly from
a shuffle. These operators cover the case it cannot handle: one side is an aggregate on the join
key. Rows are salted by their id, and the other side is replicated only for the salts that occur.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.aggregates import total
from wardline.session import get_shuffle_partitions

MAX_BROADCAST_SETTING = "spark.wardline.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20

_SALT_COLUMN = "_salt"
_SALTS_PER_TASK = 4
# In-memory size of a Bloom filter row: null bitmap, word index and the 64-bit word itself.
_BLOOM_FILTER_ROW_BYTES = 24


def with_group_size(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Add ``group_size`` and ``group_id`` (the minimum ``id_column``), grouping by ``keys``.

    Each row with a null key forms its own group.
    """
    salted_df = _with_salt(df, id_column)
    group_window = Window.partitionBy(*keys)
    group_stats_df = (
        salted_df.dropna(subset=list(keys))
        .groupBy(*keys, _SALT_COLUMN)
        .agg(F.count("*").alias("group_size"), F.min(id_column).alias("group_id"))
        .withColumn("group_size", F.sum("group_size").over(group_window))
        .withColumn("group_id", F.min("group_id").over(group_window))
        .filter(F.col("group_size") > 1)
    )
    return salted_df.join(group_stats_df, [*keys, _SALT_COLUMN], "left").select(
        *df.columns,
        F.coalesce("group_id", id_column).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the keys to handle skew in ``df``."""
    salted_df = _with_salt(df, id_column)
    salted_lookup_df = (
        salted_df.select(*keys, _SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left-join a stored or checkpointed table, broadcasting it if small and salting otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_left_join(df, lookup_df, keys, id_column)


def semi_join_materialized(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join against a materialized table on an integer key, shuffling only likely matches."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "semi")
    return apply_bloom_filter(df, lookup_df, key).join(lookup_df, key, "semi")


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer key may be in ``lookup_df``, without shuffling ``df``.

    Each lookup key sets three bits in one word of a Bloom filter. The filter size is capped at the
    broadcast threshold, so more keys only raise the false positive rate. No true match is dropped.
    """
    n_words = max(_get_broadcast_threshold(df) // _BLOOM_FILTER_ROW_BYTES, 1)
    hash_sql = f"xxhash64(bigint(`{key}`))"
    word_index = F.expr(f"pmod({hash_sql} >> 18, {n_words})")
    mask = F.expr(
        " | ".join(f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if it fits the broadcast threshold.

    Deciding before the join avoids shuffling the other side. Larger tables are returned
    unchanged.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table of scalar columns and numeric arrays fits the broadcast threshold."""
    sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    sizes += [
        8 * F.array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    (n_bytes,) = df.agg(
        sum(map(total, sizes), F.count("*") * _fixed_row_bytes(df))
    ).first()
    return n_bytes <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def _fixed_row_bytes(df: DataFrame) -> int:
    """Return a row's fixed-width size in memory: 8 bytes per column plus 8 for the null bitmap."""
    return 8 * (len(df.columns) + 1)


def _with_salt(df: DataFrame, id_column: str) -> DataFrame:
    n_salts = get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
    return df.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(id_column), n_salts))
