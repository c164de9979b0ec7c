"""Probability calibration (Platt scaling and isotonic), fitted on counts per distinct score."""

from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.aggregates import total
from wardline.risk.learners import as_vector, sigmoid
from wardline.sources import files
from wardline.sources.scratch import materialize

MAX_POOLS = 1_000_000


@dataclass(frozen=True)
class PlattCurve:
    """Platt scaling: ``p = 1 / (1 + exp(-(slope * score + intercept)))``.

    The defaults convert log-odds to probabilities without rescaling.
    """

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, counts: DataFrame, smoothed: bool = False, tolerance: float = 1e-12
    ) -> Self | None:
        """Fit by maximum likelihood on the output of ``evaluation.count_by_score``.

        Return None if there is no unique finite solution, which happens when a score threshold
        separates the labels. ``smoothed`` applies label smoothing (Platt, 1999), which prevents
        separation.
        """
        counts = materialize(counts)
        pos_weight = F.col("n_positive")
        neg_weight = F.col("n_rows") - F.col("n_positive")
        if smoothed:
            n_positive, n_negative = counts.agg(
                total(pos_weight), total(neg_weight)
            ).first()
            pos_weight += neg_weight / (n_negative + 2) - pos_weight / (n_positive + 2)
            neg_weight = F.col("n_rows") - pos_weight
        weights = F.array(neg_weight, pos_weight).cast("array<double>")
        training_df = counts.select(
            "score", F.posexplode(weights).alias("label", "weight")
        )
        training_df = training_df.filter(F.col("weight") > 0)
        if not _labels_overlap(training_df):
            return None
        estimator = LogisticRegression(weightCol="weight", tol=tolerance, maxIter=300)
        model = estimator.fit(
            training_df.select(as_vector(F.array("score"), 1), "label", "weight")
        )
        return cls(float(model.coefficients[0]), model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**files.read_json(spark, f"{path}/platt.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/platt.json", asdict(self))

    def apply(self, score: Column) -> Column:
        return sigmoid(self.slope * score + self.intercept)


@dataclass(frozen=True)
class IsotonicMap:
    """Isotonic calibration: a non-decreasing least-squares fit of the labels on the score."""

    steps: IsotonicRegressionModel

    @classmethod
    def fit(cls, counts: DataFrame, max_pools: int = MAX_POOLS) -> Self | None:
        """Fit on the output of ``evaluation.count_by_score``, or return None if it is empty.

        The pool adjacent violators algorithm (PAVA) runs on progressively fewer range partitions
        until at most ``max_pools`` pools remain for MLlib to collect and fit. The result is exact
        regardless of pooling order. Raise ValueError if it has more than ``max_pools`` steps.
        """
        pools = counts.selectExpr(
            "score AS low", "score AS high", "n_rows", "n_positive"
        )
        n_pools = pools.count()
        while n_pools > max_pools:
            partitioned_pools = pools.repartitionByRange(n_pools // max_pools, "low")
            sorted_pools = partitioned_pools.sortWithinPartitions("low")
            pools = materialize(
                sorted_pools.mapInArrow(_make_pava_function(), pools.schema)
            )
            prev_n_pools, n_pools = n_pools, pools.count()
            if n_pools == prev_n_pools:
                raise ValueError(f"the isotonic map has more than {max_pools} steps")
        if n_pools == 0:
            return None
        endpoints = F.array_distinct(F.array("low", "high"))
        training_df = pools.select(
            F.explode(endpoints).alias("score"),
            (F.col("n_positive") / F.col("n_rows")).alias("rate"),
            (F.col("n_rows") / F.array_size(endpoints)).alias("weight"),
        )
        estimator = IsotonicRegression(
            featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="p"
        )
        return cls(estimator.fit(training_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            IsotonicRegressionModel.read().session(spark).load(f"{path}/isotonic")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.steps.write().session(spark).save(f"{path}/isotonic")

    def with_p(self, scores: DataFrame) -> DataFrame:
        """Add probability ``p``, interpolating within the fitted range and clamping outside it."""
        return self.steps.transform(scores)


def _make_pava_function():
    """Build the per-partition PAVA function as a closure so executors don't need this package."""

    def pool_adjacent_violators(batches):
        stack = []
        for batch in batches:
            for low, high, n_rows, n_positive in zip(*batch.to_pydict().values()):
                while stack and stack[-1][3] * n_rows >= n_positive * stack[-1][2]:
                    low, _, prev_n_rows, prev_n_positive = stack.pop()
                    n_rows = n_rows + prev_n_rows
                    n_positive = n_positive + prev_n_positive
                stack.append((low, high, n_rows, n_positive))
        if stack:
            yield pa.record_batch(
                [list(column) for column in zip(*stack)], batch.schema
            )

    return pool_adjacent_violators


def _labels_overlap(df: DataFrame) -> bool:
    pos_scores, neg_scores = (
        F.when(F.col("label") == label, F.col("score")) for label in (1, 0)
    )
    has_overlap = (F.min(pos_scores) < F.max(neg_scores)) & (
        F.min(neg_scores) < F.max(pos_scores)
    )
    return bool(df.agg(has_overlap).first()[0])
