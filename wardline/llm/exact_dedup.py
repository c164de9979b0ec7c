"""Exact deduplication by 128-bit content hash, with a byte-level collision check.

The first pass hashes every document. Only documents that share a hash are read again and grouped
by content to verify that each hash maps to a single text. Partial aggregation removes duplicates
before that shuffle, so even a text with a billion copies is shuffled only once per task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.documents import WHITE_SPACE, null_to_empty
from wardline.operators.skew import broadcast_or_salted_join, semi_join_materialized
from wardline.sources.scratch import materialize

HASH_BYTES = 16

_GROUP_KEY = ["hash", "variant"]


def remove_whitespace(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks. Null is treated as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, null_to_empty(text)
    )


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    priority: Column | None = None,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are duplicates if their ``content`` is identical, with null treated as empty. Each group
    keeps the row with the highest integer ``priority``, breaking ties by smallest ``doc_id``
    (nulls last). Fully identical rows are ordinary duplicates, and exactly one is marked ``kept``.
    Other columns are ignored, and empty input returns no rows.

    The hash is the first ``hash_bytes`` of the content's SHA-256. Its length doesn't affect
    results.
    """
    content_df = docs.select(
        "doc_id",
        F.xxhash64("doc_id").alias("id_hash"),
        null_to_empty(content).alias("content"),
        F.coalesce(F.lit(priority).cast("bigint"), F.lit(0)).alias("priority"),
    )
    digests_df = _materialize_digests(_hash_contents(content_df, hash_bytes))
    groups_df = _find_duplicate_groups(digests_df)
    candidate_ids_df = materialize(
        _join_groups(digests_df, groups_df).filter("group_size > 1").select("id_hash")
    )
    candidates_df = _hash_contents(
        semi_join_materialized(content_df, candidate_ids_df, "id_hash"), hash_bytes
    )
    collisions_df = _find_hash_collisions(candidates_df)
    if not collisions_df.isEmpty():
        resolved_df = (
            candidates_df.drop("variant")
            .join(collisions_df, ["hash", "content"])
            .drop("content")
        )
        non_colliding_df = digests_df.drop("row_id").join(
            collisions_df, "hash", "left_anti"
        )
        digests_df = _materialize_digests(non_colliding_df.unionByName(resolved_df))
        groups_df = _find_duplicate_groups(digests_df)
    is_unique = F.col("group_size").isNull()
    return _join_groups(digests_df, groups_df).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row_id") == F.col("keep_row_id"))).alias("kept"),
        "text_sha256",
    )


def _hash_contents(content_df: DataFrame, hash_bytes: int) -> DataFrame:
    hashed_df = content_df.withColumn("text_sha256", F.sha2("content", 256))
    hash_prefix = F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
    return hashed_df.withColumns({"hash": hash_prefix, "variant": F.lit(0)})


def _materialize_digests(hashed_df: DataFrame) -> DataFrame:
    return materialize(
        hashed_df.drop("content").withColumn("row_id", F.monotonically_increasing_id())
    )


def _find_duplicate_groups(digests_df: DataFrame) -> DataFrame:
    """Return the size and the row to keep for each group of two or more rows."""
    sort_key = F.struct(
        (-F.col("priority")).alias("rank"),
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        "row_id",
    )
    groups_df = digests_df.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")
    )
    duplicate_groups_df = groups_df.filter("group_size > 1").select(
        *_GROUP_KEY,
        "group_size",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("keeper.row_id").alias("keep_row_id"),
    )
    return materialize(duplicate_groups_df)


def _join_groups(digests_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    return broadcast_or_salted_join(digests_df, groups_df, _GROUP_KEY, "row_id")


def _find_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Find distinct contents that share a hash and assign each a ``variant`` number."""
    hash_window = Window.partitionBy("hash")
    distinct_df = candidates_df.select("hash", "content").distinct()
    counts_df = distinct_df.withColumn("n_contents", F.count("*").over(hash_window))
    variant = F.row_number().over(hash_window.orderBy("content")).alias("variant")
    return materialize(
        counts_df.filter("n_contents > 1").select("hash", "content", variant)
    )
