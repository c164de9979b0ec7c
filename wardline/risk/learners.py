"""MLlib learners: a logistic regression baseline and gradient-boosted trees.

Both take rows with the ``MODEL_INPUTS`` columns and output a ``margin``, the uncalibrated log-odds.
The margin equals the model's ``base_value`` plus one contribution per feature.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.risk import shapley
from wardline.risk.cohort import ROW_KEY
from wardline.risk.features import MODEL_INPUTS, input_array
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.scratch import materialize, new_scratch_path

PENALTY = 0.005
TREE_DEPTH = 3
N_TREES = 20
MIN_NODE_SHARE = 0.02

# Training runs many short iterations, so scheduling overhead dominates when tasks are too small.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_SEED = 65


@dataclass(frozen=True)
class TrainingSet:
    """``features`` and ``label`` rows with counts, partitioned and sorted for reproducible fits."""

    rows: DataFrame
    n_rows: int
    n_positive: int
    last_date: date | None

    @classmethod
    def of(cls, inputs: DataFrame) -> Self:
        summary = inputs.agg(
            F.count("*"), F.count_if(F.col("label") == 1), F.max("as_of")
        )
        n_rows, n_positive, last_date = summary.first()
        cores = inputs.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(cores, n_rows // _MIN_ROWS_PER_TASK + 1), n_rows // _MAX_ROWS_PER_TASK
        )
        partitioned = inputs.repartition(
            n_partitions, "person_id"
        ).sortWithinPartitions(ROW_KEY)
        rows = materialize(partitioned.select(_input_vector(), "label"))
        return cls(rows, n_rows, n_positive, last_date)

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    def class_weight(self) -> Column:
        """Return a balanced row weight, so that both classes have the same total weight."""
        n_negative = self.n_rows - self.n_positive
        class_count = F.when(F.col("label") == 1, self.n_positive).otherwise(n_negative)
        return self.n_rows / 2 / class_count


@dataclass(frozen=True)
class LogisticModel:
    """Ridge logistic regression, with coefficients per standard deviation of each feature."""

    means: dict[str, float]
    deviations: dict[str, float]
    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, training: TrainingSet, penalty: float = PENALTY) -> Self:
        """Minimise mean log loss plus ``penalty`` times the sum of squared coefficients."""
        if not training.has_both_labels:
            return cls.constant(training)
        # MLlib fits and regularises standardised features, but returns original-scale coefficients.
        estimator = LogisticRegression(regParam=2 * penalty, tol=1e-10, maxIter=300)
        moments = training.rows.select(
            Summarizer.metrics("mean", "std").summary(F.col("features"))
        )
        fitted, (summary,) = run_concurrently(
            training.rows.sparkSession,
            lambda: estimator.fit(training.rows),
            moments.first,
        )
        means = summary.mean.toArray()
        deviations = summary.std.toArray()
        raw_coefficients = fitted.coefficients.toArray()
        return cls(
            means=dict(zip(MODEL_INPUTS, means.tolist())),
            deviations=dict(zip(MODEL_INPUTS, deviations.tolist())),
            coefficients=dict(
                zip(MODEL_INPUTS, (raw_coefficients * deviations).tolist())
            ),
            intercept=fitted.intercept + float(raw_coefficients @ means),
        )

    @classmethod
    def constant(cls, training: TrainingSet) -> Self:
        """Return an intercept-only model of the smoothed outcome rate, for single-class data."""
        zeros = dict.fromkeys(MODEL_INPUTS, 0.0)
        odds = (training.n_positive + 1) / (training.n_rows - training.n_positive + 1)
        return cls(zeros, zeros, zeros, math.log(odds))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**files.read_json(spark, f"{path}/logistic.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/logistic.json", asdict(self))

    def odds_ratios(self) -> dict[str, float]:
        """Return each feature's odds ratio per standard deviation, and the baseline odds."""
        terms = self.coefficients | {"intercept": self.intercept}
        return {name: math.exp(value) for name, value in terms.items()}

    def with_margin(self, inputs: DataFrame) -> DataFrame:
        return inputs.withColumn(
            "margin", F.expr(" + ".join(self._terms())) + self.intercept
        )

    def with_contributions(self, inputs: DataFrame) -> DataFrame:
        terms = F.expr(f"array({', '.join(self._terms())})")
        return inputs.withColumns(
            {"contributions": terms, "base_value": F.lit(self.intercept)}
        )

    def _terms(self) -> Iterator[str]:
        """Yield one SQL expression per feature: its coefficient times its standardised value."""
        for name in MODEL_INPUTS:
            mean = self.means[name]
            deviation = self.deviations[name]
            term = (
                f"{self.coefficients[name]!r}D * ({name} - {mean!r}D) / {deviation!r}D"
            )
            yield term if deviation else "0D"


@dataclass(frozen=True)
class BoostedTrees:
    """Class-weighted gradient-boosted trees."""

    ensemble: GBTClassificationModel
    loaded_from: str | None = None

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        depth: int = TREE_DEPTH,
        n_trees: int = N_TREES,
        step_size: float = 0.1,
        min_node_share: float = MIN_NODE_SHARE,
    ) -> "BoostedTrees | LogisticModel":
        """Fit the ensemble, or a constant model if only one class is present.

        Every node holds at least ``min_node_share`` of the total row weight. A higher value reduces
        overfitting, but excludes rare features from the trees and therefore from the reasons.
        """
        if not training.has_both_labels:
            return LogisticModel.constant(training)
        estimator = GBTClassifier(
            weightCol="weight",
            maxDepth=depth,
            maxIter=n_trees,
            stepSize=step_size,
            minWeightFractionPerNode=min_node_share,
            seed=_SEED,
        )
        return cls(
            estimator.fit(training.rows.withColumn("weight", training.class_weight()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            GBTClassificationModel.read().session(spark).load(f"{path}/trees"), path
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.ensemble.write().session(spark).save(f"{path}/trees")

    def with_margin(self, inputs: DataFrame) -> DataFrame:
        scored = self.ensemble.transform(inputs.select("*", _input_vector()))
        # MLlib's raw GBT prediction is half the log-odds.
        return scored.select(
            *inputs.columns,
            (2 * vector_to_array(F.col("rawPrediction"))[1]).alias("margin"),
        )

    def with_contributions(self, inputs: DataFrame) -> DataFrame:
        spark = inputs.sparkSession
        path = self.loaded_from
        if path is None:
            # PySpark doesn't expose the tree nodes, so they must be read from a saved model.
            path = new_scratch_path(spark, "model")
            self.save(spark, path)
        scales = [2 * weight for weight in self.ensemble.treeWeights]
        leaves = shapley.read_leaves(spark, f"{path}/trees", scales)
        explained = shapley.with_contributions(inputs, MODEL_INPUTS, leaves)
        return explained.withColumn("base_value", F.lit(shapley.expected_value(leaves)))


Learner = LogisticModel | BoostedTrees


def load_learner(spark: SparkSession, path: str) -> Learner:
    """Load the learner at ``path``, detecting its type from the saved files."""
    learner_cls = (
        BoostedTrees if files.exists(spark, f"{path}/trees") else LogisticModel
    )
    return learner_cls.load(spark, path)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def as_vector(values: Column, size: int) -> Column:
    """Convert an array to a ``features`` vector. The size metadata avoids an extra MLlib job."""
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )


def _input_vector() -> Column:
    return as_vector(input_array(), len(MODEL_INPUTS))
