"""Test that ranks, running sums and joins match standard windows and joins while avoiding skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.results import collect_sorted_rows
from wardline.operators import ordering, skew
from wardline.operators.shaping import count_distinct_ids
from wardline.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_tasks")

N_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with about half its rows in one group and mostly tied values."""
    rng = random.Random(1)
    groups = ["hot"] * 20 + [f"cold {number}" for number in range(20)]
    values = [
        (n, rng.choice(groups), rng.choice([0, 0, 0, n % 7])) for n in range(N_ROWS)
    ]
    return create_small_dataframe(spark, values, "id bigint, grp string, value bigint")


def max_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_global_row_numbers_follow_lexicographic_order(rows):
    numbered_df = ordering.with_global_row_number(
        rows.select(F.col("id").cast("string")), ["id"], "n"
    )
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate(sorted(map(str, range(N_ROWS))), start=1)
    )


def test_ranks_match_window_without_partition_skew(rows):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("grp")
    ranked_df = ordering.with_rank(rows, ["grp"], order_by, "rank")
    expected_df = rows.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)
    assert max_task_share(ranked_df) < 0.25


@pytest.mark.parametrize("count", [0, 5, 1200])
def test_top_n_per_group_is_exact_above_and_below_threshold(rows, count):
    order_by = [F.desc("value"), "id"]
    ranked_df = rows.select(
        "*", F.row_number().over(Window.partitionBy("grp").orderBy(*order_by))
    )
    expected = [row for row in collect_sorted_rows(ranked_df) if row[-1] <= count]
    assert (
        collect_sorted_rows(
            ordering.top_n_per_group(rows, ["grp"], order_by, count, "rank")
        )
        == expected
    )


def test_running_sums_match_window(rows):
    window = Window.partitionBy("grp")
    expected_df = rows.select(
        "*", F.sum("value").over(window.orderBy("id")), F.sum("value").over(window)
    )
    assert collect_sorted_rows(
        ordering.with_running_sums(rows, ["grp"], ["id"], ["value"])
    ) == collect_sorted_rows(expected_df)


def test_group_sizes_match_window_without_partition_skew(rows):
    window = Window.partitionBy("grp")
    result_df = skew.with_group_size(rows, ["grp"], "id")
    expected_df = rows.select("*", F.min("id").over(window), F.count("*").over(window))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_task_share(result_df) < 0.25


def test_null_keys_are_not_grouped_together(spark):
    null_keys_df = create_small_dataframe(
        spark, [(1, None), (2, None)], "id bigint, grp string"
    )
    result_df = skew.with_group_size(null_keys_df, ["grp"], "id")
    assert collect_sorted_rows(result_df) == [(1, None, 1, 1), (2, None, 2, 1)]


def test_salted_join_matches_left_join_without_partition_skew(rows):
    lookup_df = rows.filter(F.col("grp") != "cold 3").groupBy("grp").count()
    joined_df = skew.salted_left_join(rows, lookup_df, ["grp"], "id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup_df, "grp", "left")
    )
    assert max_task_share(joined_df) < 0.25


@pytest.mark.parametrize(("column", "is_broadcast"), [("id", True), ("grp", False)])
def test_broadcast_threshold_accounts_for_string_size(
    rows, capsys, configure, column, is_broadcast
):
    configure(skew.MAX_BROADCAST_SETTING, str(16 * N_ROWS))
    rows.join(skew.broadcast_if_small(rows.select(column)), column).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_counts_distinct_ids_across_full_bigint_range(spark):
    ids = [*range(-70, 70), 2**63 - 1, -(2**63), 63, 63, 0]
    ids_df = create_small_dataframe(
        spark, [(number, number % 2) for number in ids], "id bigint, odd int"
    )
    assert collect_sorted_rows(count_distinct_ids(ids_df, "id", "n")) == [
        (0, 71),
        (1, 71),
    ]
