"""Feature correlations over pairwise-complete observations.

MLlib's correlation doesn't support pairwise deletion of nulls, and one SQL aggregate per pair is
slow. Instead, each task computes partial moments with matrix products, and Spark aggregates them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.aggregates import pearson
from wardline.operators.shaping import union_by_name

REDUNDANCY_THRESHOLD = 0.7

_PER_FEATURE_COLUMNS = [
    f"{stat}_{side}" for stat in ("sum", "squares", "min", "max") for side in "ab"
]
_MOMENTS_SCHEMA = "feature_a string, feature_b string, " + ", ".join(
    f"{name} double" for name in ("n_rows", "products", *_PER_FEATURE_COLUMNS)
)


def compute_correlations(
    features: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute Pearson's ``r`` (null unless both features vary) and a redundancy flag per pair."""
    feature_names = sorted(feature_names)
    # An all-null row doesn't affect the statistics, but ensures pairs are emitted for empty input.
    null_row = features.sparkSession.range(1, numPartitions=1).select()
    values = union_by_name(
        [
            features.selectExpr(
                *[f"double({name}) AS {name}" for name in feature_names]
            ),
            null_row,
        ]
    )
    n = F.sum("n_rows")
    sum_a = F.sum("sum_a")
    sum_b = F.sum("sum_b")
    r = pearson(
        covariance=n * F.sum("products") - sum_a * sum_b,
        variance_a=n * F.sum("squares_a") - sum_a * sum_a,
        variance_b=n * F.sum("squares_b") - sum_b * sum_b,
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    return (
        values.mapInArrow(_make_moments_function(feature_names), _MOMENTS_SCHEMA)
        .groupBy("feature_a", "feature_b")
        .agg(n.cast("bigint").alias("n_rows"), F.when(both_vary, r).alias("r"))
        .withColumn("redundant", (F.abs("r") >= REDUNDANCY_THRESHOLD).eqNullSafe(True))
    )


def _make_moments_function(feature_names: list[str]):
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package.

    In each matrix, cell ``[i, j]`` describes feature i over the rows where feature j is non-null.
    """

    def compute_moments(batches):
        shape = (len(feature_names), len(feature_names))
        counts, products, sums, squares = np.zeros((4, *shape))
        mins = np.full(shape, np.inf)
        maxs = np.full(shape, -np.inf)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(values)
            filled = np.where(not_null, values, 0.0)
            weights = not_null.astype(float)
            counts += weights @ weights.T
            products += filled @ filled.T
            sums += filled @ weights.T
            squares += filled**2 @ weights.T
            for j, row_mask in enumerate(not_null):
                observed = np.column_stack(
                    [values[:, row_mask], np.full(len(feature_names), np.nan)]
                )
                mins[:, j] = np.fmin(mins[:, j], np.fmin.reduce(observed, axis=1))
                maxs[:, j] = np.fmax(maxs[:, j], np.fmax.reduce(observed, axis=1))
        a, b = np.triu_indices(len(feature_names), k=1)
        columns = {
            "feature_a": np.take(feature_names, a),
            "feature_b": np.take(feature_names, b),
        }
        columns |= {"n_rows": counts[a, b], "products": products[a, b]}
        feature_stats = {"sum": sums, "squares": squares, "min": mins, "max": maxs}
        for name, matrix in feature_stats.items():
            columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(columns)

    return compute_moments
