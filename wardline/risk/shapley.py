"""Exact Shapley values for boosted trees, computed for every row on the executors.

An absent feature is marginalised by weighting a split's branches by their share of the training
rows (Lundberg et al., Nature Machine Intelligence, 2020). Each leaf then contributes its value
times one factor per feature on its path: an indicator of whether the row satisfies the condition
if the feature is present, or the condition's share if it is absent. A feature's contribution from
a leaf depends only on which of those few conditions a row satisfies, so it is precomputed in a
lookup table per leaf.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


class Condition(NamedTuple):
    """A path's bounds on one feature, ``above < x <= up_to``, and the share of rows that pass."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's value in log-odds, and its path conditions keyed by feature index."""

    value: float
    conditions: Mapping[int, Condition]


def read_leaves(
    spark: SparkSession, model_path: str, scales: Sequence[float]
) -> list[Leaf]:
    """Read the leaves of a saved MLlib ensemble, multiplying each tree's values by its scale."""
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def traverse(node: Row, conditions: dict[int, Condition]) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(node.prediction * scales[node.treeID], conditions)
            return
        index = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        left = nodes[node.treeID, node.leftChild]
        right = nodes[node.treeID, node.rightChild]
        left_share = left.rawCount / (left.rawCount + right.rawCount)
        lower, upper, share = conditions.get(index, Condition())
        left_condition = Condition(lower, min(upper, threshold), share * left_share)
        right_condition = Condition(
            max(lower, threshold), upper, share * (1 - left_share)
        )
        yield from traverse(left, conditions | {index: left_condition})
        yield from traverse(right, conditions | {index: right_condition})

    return [
        leaf
        for tree_id in range(len(scales))
        for leaf in traverse(nodes[tree_id, 0], {})
    ]


def expected_value(leaves: Sequence[Leaf]) -> float:
    """Return the ensemble's base value: its expected output when every feature is absent."""
    return float(
        sum(
            leaf.value * np.prod([c.share for c in leaf.conditions.values()])
            for leaf in leaves
        )
    )


def with_contributions(
    df: DataFrame, input_cols: Sequence[str], leaves: Sequence[Leaf]
) -> DataFrame:
    """Add ``contributions``: an array with the Shapley value of each of the input columns."""
    input_cols = list(input_cols)
    lookups = [
        (
            [(index, c.above, c.up_to) for index, c in leaf.conditions.items()],
            _compute_leaf_shapley_values(leaf),
        )
        for leaf in leaves
        if leaf.conditions
    ]

    # Capture only plain values in the closure, so that executors don't need this package.
    def explain_batches(batches):
        for batch in batches:
            values = [batch[name].to_numpy() for name in input_cols]
            contributions = np.zeros((len(input_cols), batch.num_rows))
            for conditions, shapley_table in lookups:
                bitmask = sum(
                    ((values[index] > lower) & (values[index] <= upper)) << bit
                    for bit, (index, lower, upper) in enumerate(conditions)
                )
                for (index, _, _), shapley_values in zip(conditions, shapley_table):
                    contributions[index] += shapley_values[bitmask]
            offsets = np.arange(
                0, contributions.size + 1, len(input_cols), dtype=np.int32
            )
            column = pa.ListArray.from_arrays(offsets, contributions.T.ravel())
            yield batch.append_column("contributions", column)

    schema = StructType(
        [*df.schema, StructField("contributions", ArrayType(DoubleType()))]
    )
    return df.mapInArrow(explain_batches, schema)


def _compute_leaf_shapley_values(leaf: Leaf) -> np.ndarray:
    """Return a leaf's Shapley values, indexed by path feature and bitmask of satisfied conditions.

    Each value is the feature's marginal contribution when every other feature is present with
    probability t, integrated over t from 0 to 1. The integrand is a polynomial, so Gaussian
    quadrature is exact.
    """
    shares = np.array([condition.share for condition in leaf.conditions.values()])[
        :, None
    ]
    depth = len(shares)
    satisfied = (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
    points, weights = np.polynomial.legendre.leggauss(depth)
    factors = shares[..., None] + (satisfied - shares)[..., None] * (points + 1) / 2
    other_products = np.stack(
        [np.delete(factors, i, axis=0).prod(axis=0) for i in range(depth)]
    )
    return leaf.value * (satisfied - shares) * (other_products @ (weights / 2))
