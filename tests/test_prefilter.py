"""Test the Bloom filter: no false negatives at any size, and few false positives unless saturated."""

import pytest

from tests.support.results import collect_sorted_rows
from wardline.operators.skew import (
    MAX_BROADCAST_SETTING,
    apply_bloom_filter,
    semi_join_materialized,
)


@pytest.mark.parametrize(
    ("bound", "most_others"), [(0, 18_000), (12_000, 360), (2**20, 18)]
)
def test_bloom_filter_has_no_false_negatives(spark, configure, bound, most_others):
    configure(MAX_BROADCAST_SETTING, str(bound))
    df = spark.range(-10_000, 10_000)
    keys_df = df.selectExpr("if(id % 10 = 0, int(id), NULL) AS id")
    expected = [(key,) for key in range(-10_000, 10_000, 10)]
    filtered_rows = collect_sorted_rows(apply_bloom_filter(df, keys_df, "id"))
    assert (
        set(expected) <= set(filtered_rows)
        and len(filtered_rows) <= len(expected) + most_others
    )
    assert collect_sorted_rows(semi_join_materialized(df, keys_df, "id")) == expected


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert apply_bloom_filter(spark.range(5), spark.range(0), "id").isEmpty()
