"""Fuzzy name matching within blocks, avoiding all-pairs comparison in large blocks.

Two names within edit distance two become equal after deleting up to two characters from each, so
these deletion variants serve as join keys. Reference names that yield the same variant from the
same positions differ only in characters that cost an edit anyway, so only the lowest id is kept
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). The number of
candidates per name is therefore bounded by its length, regardless of block size.

Not every deletion is needed. The first edit between two names is where their common prefix ends,
and the last is where their common suffix begins. A name therefore needs deletions only at its
branch positions, where it diverges from another name in its block when read from either end.
There are few of these, even for long names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.shaping import union_by_name
from wardline.operators.skew import salted_left_join, with_group_size
from wardline.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
LARGE_BLOCK_THRESHOLD = 32


def find_nearest_spellings(
    query_df: DataFrame,
    reference_df: DataFrame,
    block_keys: Sequence[str],
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the nearest ``known_id`` and its ``distance`` per distinct query block and ``name``.

    ``reference_df`` has the blocking keys, ``name`` and ``known_id``. A match must be in the same
    block and within ``MAX_EDIT_DISTANCE`` Levenshtein edits. Ties go to the lowest id.

    Names are deduplicated first. Blocks with up to ``large_block_threshold`` distinct names are
    compared pairwise, and larger blocks are joined on deletion variants. Both methods are exact.
    """
    keys = [*block_keys, "name"]
    names_df = get_distinct_spellings(query_df, reference_df, block_keys)
    is_exact = F.isnotnull("known_id") & F.col("is_wanted")
    exact_df = names_df.filter(is_exact).withColumn("distance", F.lit(0))
    fuzzy_df = (
        generate_candidate_pairs(names_df, block_keys, large_block_threshold)
        .withColumn("distance", F.levenshtein("name", "known_name", MAX_EDIT_DISTANCE))
        .filter(F.col("distance") >= 0)
        .groupBy(*keys)
        .agg(F.min(F.struct("distance", "known_id")).alias("best"))
        .select(*keys, "best.*")
    )
    return union_by_name(
        df.select(*keys, "known_id", "distance") for df in (exact_df, fuzzy_df)
    )


def get_distinct_spellings(
    query_df: DataFrame, reference_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Return the lowest ``known_id``, ``is_wanted`` and block ``group_size`` per block and name."""
    keys = [*block_keys, "name"]
    names_df = (
        union_by_name(
            [reference_df, query_df.select(*keys, F.lit(True).alias("is_wanted"))]
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.min("known_id").alias("known_id"),
            F.bool_or("is_wanted").alias("is_wanted"),
        )
    )
    return materialize(with_group_size(materialize(names_df), block_keys, "name"))


def generate_candidate_pairs(
    names_df: DataFrame,
    block_keys: Sequence[str],
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Pair each unmatched ``name`` with every candidate ``known_name`` and ``known_id``."""
    is_large_block = F.col("group_size") > large_block_threshold
    is_known = F.isnotnull("known_id")
    placeholder_columns = {"remainder": F.lit(""), "stands_for": F.array("known_id")}
    variants_df = names_df.filter(~is_large_block).withColumns(placeholder_columns)
    if not (large_blocks_df := names_df.filter(is_large_block)).isEmpty():
        variants_df = union_by_name(
            [variants_df, _with_deletion_variants(large_blocks_df, block_keys)]
        )
    representatives_df = (
        variants_df.filter(is_known)
        .groupBy(*block_keys, "remainder", "stands_for")
        .agg(
            F.min("known_id").alias("known_id"),
            F.min_by("name", "known_id").alias("known_name"),
        )
    )
    unmatched_df = variants_df.filter(~is_known).select(
        *block_keys, "name", "remainder"
    )
    return unmatched_df.join(representatives_df, [*block_keys, "remainder"])


def _with_deletion_variants(
    names_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Explode names into variants (``remainder``) and deleted positions (``stands_for``; 0 = none)."""
    name = F.col("name")
    first = F.col("first")
    second = F.col("second")
    # Two adjacent insertions both fall at the end of the common prefix.
    adjacent_positions = F.transform("from_start", lambda position: position + 1)

    def explode_positions(positions: Column) -> Column:
        valid_positions = F.filter(
            positions, lambda position: position.between(1, F.length(name))
        )
        return F.explode(F.array_append(valid_positions, 0))

    def delete_char(text: Column, position: Column) -> Column:
        return F.when(position == 0, text).otherwise(
            F.overlay(text, F.lit(""), position, F.lit(1))
        )

    return (
        _with_branch_positions(names_df, block_keys)
        .withColumn("first", explode_positions(F.col("from_start")))
        .withColumn(
            "second", explode_positions(F.array_union("from_end", adjacent_positions))
        )
        .filter((second == 0) | (first < second))
        .withColumn("remainder", delete_char(delete_char(name, second), first))
        .withColumn(
            "stands_for", F.sort_array(F.array(first, second)).cast("array<bigint>")
        )
    )


def _with_branch_positions(names_df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Find where each name diverges from others in its block, ``from_start`` and ``from_end``."""
    name = F.col("name")
    depth = F.col("depth")
    is_forward = F.col("is_forward")
    text = F.when(is_forward, name).otherwise(F.reverse(name))
    prefixes_df = (
        names_df.select(*block_keys, "name", "known_id")
        .withColumn("is_forward", F.explode(F.lit([True, False])))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.length(name))))
        # Prefix hash collisions are safe: they only add branch positions and thus candidates.
        .withColumn("stem", F.xxhash64(*block_keys, is_forward, F.left(text, depth)))
    )
    next_hash = F.xxhash64(text.substr(depth + 1, F.lit(1)))
    trie_df = prefixes_df.groupBy("stem").agg(
        (F.min(next_hash) != F.max(next_hash)).alias("is_fork")
    )
    is_branch = F.col("is_fork")
    return (
        salted_left_join(prefixes_df, trie_df.filter(is_branch), ["stem"], "name")
        .groupBy(*block_keys, "name", "known_id")
        .agg(
            F.collect_list(F.when(is_branch & is_forward, depth + 1)).alias(
                "from_start"
            ),
            F.collect_list(
                F.when(is_branch & ~is_forward, F.length(name) - depth)
            ).alias("from_end"),
        )
    )
