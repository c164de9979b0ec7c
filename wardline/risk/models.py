"""The deployable risk model, its development data splits, and model selection."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from operator import or_
from statistics import fmean
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.shaping import union_by_name
from wardline.risk import evaluation
from wardline.risk.calibration import PlattCurve
from wardline.risk.cohort import ROW_KEY, TRAIN, SplitPeriods
from wardline.risk.features import fit_imputation_values, build_model_inputs
from wardline.risk.learners import (
    BoostedTrees,
    Learner,
    LogisticModel,
    TrainingSet,
    load_learner,
)
from wardline.risk.reasons import top_reasons
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.tables import create_small_dataframe

# The PR AUC gain required to prefer a complex model over an interpretable one.
MIN_PR_AUC_GAIN = 0.01

_log = logging.getLogger(__name__)

FitFunction = Callable[[TrainingSet], Learner]

SIMPLE_CANDIDATES: Mapping[str, FitFunction] = {
    "logistic_weak": partial(LogisticModel.fit, penalty=0.005),
    "logistic_strong": partial(LogisticModel.fit, penalty=0.1),
}
COMPLEX_CANDIDATES: Mapping[str, FitFunction] = {
    "trees_shallow": partial(BoostedTrees.fit, depth=2),
    "trees_deep": partial(BoostedTrees.fit, depth=4),
}


@dataclass(frozen=True)
class ModelData:
    """The feature table with a ``split`` column, and imputation values from the training rows."""

    features: DataFrame
    replacements: dict[str, float]
    periods: SplitPeriods

    @classmethod
    def of(cls, features: DataFrame, periods: SplitPeriods) -> Self:
        """Assign splits and fit the imputation values.

        ``features`` is read many times, so it should be stored or checkpointed.
        """
        imputation_values = fit_imputation_values(
            features.filter(periods.is_training())
        )
        return cls(
            features.withColumn("split", periods.split()), imputation_values, periods
        )

    def rows(self, *splits: str) -> DataFrame:
        """Return the feature rows in the given splits, or all rows if no split is given."""
        if not splits:
            return self.features
        # The date filter is logically redundant, but lets the scan skip files for other dates.
        date_filter = reduce(or_, map(self.periods.is_in, splits))
        return self.features.filter(date_filter & F.col("split").isin(*splits))

    def inputs(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits as imputed model inputs."""
        return build_model_inputs(self.rows(*splits), self.replacements)

    def training(self) -> TrainingSet:
        return TrainingSet.of(self.inputs(TRAIN))


class UncalibratedModelError(ValueError):
    """Raised when an uncalibrated model is used to score residents' risks."""


@dataclass(frozen=True)
class RiskModel:
    """A learner with its imputation values and calibration curve, saved and loaded as a unit.

    Without a ``curve`` the probabilities are valid for ranking, but not as risk estimates. For
    example, class-weighted trees assume an adverse event rate of 50%.
    """

    learner: Learner
    replacements: dict[str, float]
    trained_to: date | None
    n_train: int
    curve: PlattCurve | None = None

    @property
    def calibrated(self) -> bool:
        return self.curve is not None

    @classmethod
    def fit(
        cls,
        fit_fn: FitFunction,
        training: TrainingSet,
        imputation_values: dict[str, float],
    ) -> Self:
        """Fit an uncalibrated model on training rows already filled with ``imputation_values``."""
        return cls(
            fit_fn(training), imputation_values, training.last_date, training.n_rows
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_json(spark, f"{path}/model.json")
        trained_to = metadata["trained_to"] and date.fromisoformat(
            metadata["trained_to"]
        )
        learner = load_learner(spark, path)
        curve = PlattCurve.load(spark, path) if metadata.get("calibrated") else None
        return cls(
            learner, metadata["replacements"], trained_to, metadata["n_train"], curve
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version. Raise ``FileExistsError`` if ``path`` exists."""
        metadata = {
            "replacements": self.replacements,
            "trained_to": self.trained_to,
            "n_train": self.n_train,
            "calibrated": self.calibrated,
        }
        with files.creating(spark, path) as staged:
            self.learner.save(spark, staged)
            if self.calibrated:
                self.curve.save(spark, staged)
            files.write_json(spark, f"{staged}/model.json", metadata)

    def calibrated_on(self, held_out: DataFrame) -> Self:
        """Return a copy with a calibration curve fitted on labelled, unweighted feature rows.

        A zero or negative slope would destroy the model's ranking. If no curve with a positive
        slope is found, the result is not ``calibrated``.
        """
        margins = self.with_p(held_out).select(F.col("margin").alias("score"), "label")
        curve = PlattCurve.fit(
            evaluation.count_by_score(margins), smoothed=True, tolerance=1e-6
        )
        if curve is None or curve.slope <= 0:
            _log.warning(
                "no rising calibration was found; the model stays uncalibrated"
            )
            curve = None
        return replace(self, curve=curve)

    def with_p(self, features: DataFrame) -> DataFrame:
        """Build the model inputs and add the ``margin`` and probability ``p``."""
        scored = self.learner.with_margin(
            build_model_inputs(features, self.replacements)
        )
        return scored.withColumn(
            "p", (self.curve or PlattCurve()).apply(F.col("margin"))
        )

    def score(
        self, features: DataFrame, as_of: date, allow_uncalibrated: bool = False
    ) -> DataFrame:
        """Return ``p``, ``reasons`` and the ``calibrated`` flag for each person at ``as_of``.

        Raise ``UncalibratedModelError`` for an uncalibrated model unless ``allow_uncalibrated``.
        """
        if not (self.calibrated or allow_uncalibrated):
            raise UncalibratedModelError(
                "the model has no calibration, so its scores aren't risks"
            )
        scored = self.with_p(features.filter(F.col("as_of") == as_of))
        reasons = top_reasons(F.col("contributions")).alias("reasons")
        calibrated = F.lit(self.calibrated).alias("calibrated")
        return self.learner.with_contributions(scored).select(
            *ROW_KEY, "p", reasons, calibrated
        )


def select_best_model(
    simple_aucs: Mapping[str, float | None], complex_aucs: Mapping[str, float | None]
) -> str:
    """Select the best simple candidate, unless a complex one gains over ``MIN_PR_AUC_GAIN``.

    A missing PR AUC ranks last and cannot establish a gain. Ties are broken by name.
    """

    def best_candidate(aucs: Mapping[str, float | None]) -> str:
        return min(
            aucs, key=lambda name: (aucs[name] is None, -(aucs[name] or 0), name)
        )

    best_simple = best_candidate(simple_aucs)
    best_complex = best_candidate(complex_aucs)
    if None in (simple_aucs[best_simple], complex_aucs[best_complex]):
        return best_simple
    return (
        best_complex
        if complex_aucs[best_complex] - simple_aucs[best_simple] > MIN_PR_AUC_GAIN
        else best_simple
    )


def cross_validate(
    inputs: DataFrame,
    simple: Mapping[str, FitFunction] = SIMPLE_CANDIDATES,
    complex_: Mapping[str, FitFunction] = COMPLEX_CANDIDATES,
    n_folds: int = 3,
) -> DataFrame:
    """Return each candidate's ``pr_auc`` per held-out fold, flagging the ``chosen`` candidate.

    Folds are grouped by person, so that nobody appears in both the training and held-out rows.
    """
    spark = inputs.sparkSession
    fold = F.pmod("person_id", F.lit(n_folds))
    builders = [
        partial(TrainingSet.of, inputs.filter(fold != fold_id))
        for fold_id in range(n_folds)
    ]
    training_sets = run_concurrently(spark, *builders)
    candidates = {**simple, **complex_}
    trials = [(name, fold_id) for name in candidates for fold_id in range(n_folds)]

    def fit_and_score(name: str, fold_id: int) -> DataFrame:
        scored = candidates[name](training_sets[fold_id]).with_margin(
            inputs.filter(fold == fold_id)
        )
        return scored.select(F.lit(name), F.lit(fold_id), "margin", "label").toDF(
            "candidate", "fold", "score", "label"
        )

    # Submit in reverse order so that the slower, complex candidates start first.
    scores = run_concurrently(
        spark, *[partial(fit_and_score, *trial) for trial in reversed(trials)]
    )
    metrics = evaluation.pr_auc(union_by_name(scores), ["candidate", "fold"]).collect()
    results = {(row.candidate, row.fold): row[2:] for row in metrics}

    def mean_pr_auc(name: str) -> float | None:
        aucs = [
            row.pr_auc
            for row in metrics
            if row.candidate == name and row.pr_auc is not None
        ]
        return fmean(aucs) if aucs else None

    chosen = select_best_model(
        *({name: mean_pr_auc(name) for name in group} for group in (simple, complex_))
    )
    return create_small_dataframe(
        spark,
        [
            (*trial, *results.get(trial, (0, 0, None)), trial[0] == chosen)
            for trial in trials
        ],
        "candidate string, fold int, n_rows bigint, n_positive bigint, pr_auc double, "
        "chosen boolean",
    )
