"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from tests.support.results import run_sql
from wardline.queries import exploration, quality
from wardline.queries.exploration_sql import FEATURE_VALUES


@pytest.fixture(params=["council", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_percentile(value: float, percent: int, values: list[float]) -> bool:
    pct_below, pct_at_or_below = (
        100 * compare(values, value).mean() for compare in (np.less, np.less_equal)
    )
    return (
        value in values
        and pct_below <= percent + 0.5
        and pct_at_or_below >= percent - 0.5
    )


def test_column_profile(spark, tables):
    profile = quality.source_column_profile(spark, tables).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 27
    for table_name, column, *stats, approx_distinct in profile:
        sql = f"""
            SELECT count(*), count(*) - count(value),
                   if(typeof(any_value(value)) = 'VARCHAR',
                      count(*) FILTER (trim(value::VARCHAR, ' ') = ''), NULL),
                   if(typeof(any_value(value)) = 'VARCHAR', max(length(value::VARCHAR)), NULL),
                   count(DISTINCT value)
            FROM (SELECT {column} AS value FROM {table_name})
        """
        ((*expected_stats, n_distinct),) = run_sql(tables, sql).fetchall()
        assert stats == expected_stats and is_within_tolerance(
            approx_distinct, n_distinct
        ), column


def test_feed_coverage(spark, tables):
    sql = """
        SELECT feed, period, count(DISTINCT person_id)
        FROM (SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS period FROM care_events)
        WHERE person_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY ALL
    """
    exact_counts = {
        (feed, period): n for feed, period, n in run_sql(tables, sql).fetchall()
    }
    estimates = exploration.feed_coverage_approx(spark, tables).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    assert all(
        is_within_tolerance(row.approx_persons, exact_counts[row[:2]])
        for row in estimates
    )


def test_arrival_lags(spark, tables):
    sql = """
        SELECT feed, list(recorded_at::DATE - event_date)
        FROM (SELECT DISTINCT * FROM care_events WHERE event_date IS NOT NULL)
        GROUP BY feed
    """
    lags_by_feed = dict(run_sql(tables, sql).fetchall())
    quantiles = exploration.late_arrival_quantiles(spark, tables).collect()
    assert len(quantiles) == 4 * len(lags_by_feed)
    for feed, percent, n_events, max_lag, lag in quantiles:
        assert (n_events, max_lag) == (len(lags_by_feed[feed]), max(lags_by_feed[feed]))
        assert is_percentile(lag, percent, lags_by_feed[feed])


def test_feature_quantiles(spark, tables):
    sql = f"""
        SELECT as_of, feature, list(value) FROM ({FEATURE_VALUES}) WHERE value IS NOT NULL
        GROUP BY ALL
    """
    feature_values = {
        (as_of, feature): values
        for as_of, feature, values in run_sql(tables, sql).fetchall()
    }
    quantiles = exploration.feature_quantiles_approx(spark, tables).collect()
    assert len(quantiles) == 5 * len(feature_values)
    for as_of, feature, percent, n_values, value in quantiles:
        assert n_values == len(feature_values[as_of, feature])
        assert is_percentile(value, percent, feature_values[as_of, feature])
