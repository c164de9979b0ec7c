"""Queries that train, compare, explain and apply the in-house risk models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.shaping import union_by_name
from wardline.plans import release, scoring, training
from wardline.plans.stratification import Stratification, StratificationSettings
from wardline.queries.inputs import load_protected_attributes, build_model_data
from wardline.queries.settings import (
    DEVELOPMENT_DATES,
    PERIODS,
    RETRAINING_POLICY,
    SCORING_DATES,
    TODAY,
    TRAINING_DATES,
)
from wardline.risk import reasons
from wardline.risk.cohort import ROW_KEY, TEST, TRAIN, VALIDATION
from wardline.risk.learners import (
    BoostedTrees,
    Learner,
    LogisticModel,
    load_learner,
    sigmoid,
)
from wardline.risk.models import ModelData, RiskModel, cross_validate
from wardline.session import run_concurrently
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import read_tables, create_small_dataframe

CHAMPION_TRAINED_TO = date(2022, 7, 1)
CHALLENGER_TRAINED_TO = date(2023, 7, 1)
LAST_MONTH = date(2025, 12, 1)


def logistic_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the logistic baseline, and return its odds ratios per standard deviation.

    The result is empty unless the training set contains both classes.
    """
    train_set = build_model_data(spark, folder, TRAINING_DATES).training()
    odds_ratios = {}
    if train_set.has_both_labels:
        model = LogisticModel.fit(train_set)
        model.save(spark, new_scratch_path(spark, "model"))
        odds_ratios = model.odds_ratios()
    return create_small_dataframe(
        spark, odds_ratios.items(), "feature string, odds_ratio double"
    )


def logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic baseline's uncalibrated probability for each validation and test row."""
    data = build_model_data(spark, folder, DEVELOPMENT_DATES)
    train_set = data.training()
    return _score_holdout(LogisticModel.fit(train_set), data).filter(
        F.lit(train_set.has_both_labels)
    )


def logistic_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resident's top three feature contributions under the logistic baseline."""
    data = build_model_data(spark, folder, [*TRAINING_DATES, TODAY])
    train_set = data.training()
    contributions = LogisticModel.fit(train_set).with_contributions(
        _get_current_inputs(data)
    )
    ranked = reasons.rank_contributions(
        contributions.filter(F.lit(train_set.has_both_labels))
    )
    top_reasons = ranked.filter(F.col("reason_rank") <= reasons.N_REASONS)
    return top_reasons.select("person_id", "reason_rank", "feature", "contribution")


def boosted_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the class-weighted boosted trees, and score each validation and test row."""
    data = build_model_data(spark, folder, DEVELOPMENT_DATES)
    model = BoostedTrees.fit(data.training())
    model.save(spark, new_scratch_path(spark, "model"))
    return _score_holdout(model, data)


def tree_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the boosted trees, and return Shapley values per resident and feature."""
    data = build_model_data(spark, folder, [*TRAINING_DATES, TODAY])
    model_path = new_scratch_path(spark, "model")
    BoostedTrees.fit(data.training()).save(spark, model_path)
    model = load_learner(spark, model_path)
    contributions = model.with_contributions(
        model.with_margin(_get_current_inputs(data))
    )
    return reasons.rank_contributions(contributions).select(
        "person_id",
        "feature",
        "input_value",
        "contribution",
        "base_value",
        sigmoid(F.col("margin")).alias("p"),
        "reason_rank",
    )


def global_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by mean absolute Shapley value over all residents, for both models."""
    data = build_model_data(spark, folder, [*TRAINING_DATES, TODAY])
    train_set = data.training()
    models = run_concurrently(
        spark, lambda: LogisticModel.fit(train_set), lambda: BoostedTrees.fit(train_set)
    )
    return union_by_name(
        reasons.importance(model.with_contributions(_get_current_inputs(data))).select(
            F.lit(name).alias("model"), "*"
        )
        for name, model in zip((training.BASELINE, training.PRIMARY), models)
    )


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate two logistic and two boosted models, preferring a simpler one in a near tie."""
    return cross_validate(build_model_data(spark, folder, TRAINING_DATES).inputs(TRAIN))


def model_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train, calibrate and evaluate both models, and recommend one."""
    data = build_model_data(spark, folder, DEVELOPMENT_DATES)
    return training.run_training(
        data,
        load_protected_attributes(spark, folder),
        new_scratch_path(spark, "training"),
    )


def challenger_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the champion with a challenger trained on an extra year, for manual sign-off."""
    data = build_model_data(spark, folder)
    output_path = new_scratch_path(spark, "challenge")
    challenger_path = f"{output_path}/challenger"
    champion, _ = run_concurrently(
        spark,
        lambda: training.train_version(
            data, CHAMPION_TRAINED_TO, f"{output_path}/champion"
        ),
        lambda: training.train_version(data, CHALLENGER_TRAINED_TO, challenger_path),
    )
    return training.run_challenge(
        champion,
        challenger_path,
        data,
        load_protected_attributes(spark, folder),
        output_path,
    )


def model_release_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check fairness and calibration by segment for both new models and the challenger.

    A model that is uncalibrated or under-flags a group is 'held'; the others await sign-off.
    """
    data = build_model_data(spark, folder)
    protected_attrs = load_protected_attributes(spark, folder)
    output_path = new_scratch_path(spark, "release")
    challenger_path = f"{output_path}/challenger"

    def train_and_review_challenger() -> None:
        training.train_version(data, CHALLENGER_TRAINED_TO, challenger_path)
        training.review_version(
            "challenger",
            challenger_path,
            data,
            protected_attrs,
            f"{output_path}/challenge",
        )

    run_concurrently(
        spark,
        lambda: training.run_training(data, protected_attrs, f"{output_path}/training"),
        train_and_review_challenger,
    )
    model_paths = [
        f"{output_path}/training/models/{name}"
        for name in (training.BASELINE, training.PRIMARY)
    ]
    reviews = union_by_name(
        release.read_review(spark, path) for path in (*model_paths, challenger_path)
    )
    count_cols = ["n_rows", "n_positive", "n_flagged"]
    rate_cols = [
        "flag_recall",
        "flag_precision",
        "outcome_rate",
        F.col("mean_score").alias("mean_p"),
    ]
    check_cols = ["other_recall", "under_flagged", "calibrated", "status"]
    return reviews.select(
        "model", "dimension", "segment", *count_cols, *rate_cols, *check_cols
    )


def monthly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score last month and this month with the recommended saved model, then rerun this month.

    If there is too little data to calibrate, residents are still ranked, with a warning and a
    flag in the score table.
    """
    data = build_model_data(spark, folder, [*DEVELOPMENT_DATES, LAST_MONTH, TODAY])
    output_path = new_scratch_path(spark, "scoring")
    training.run_training(
        data, load_protected_attributes(spark, folder), f"{output_path}/training"
    )
    model = training.get_recommended_model(spark, f"{output_path}/training")
    address, areas = read_tables(spark, folder, "address", "areas")
    for as_of in (LAST_MONTH, TODAY, TODAY):
        scoring.run_monthly_scoring(
            data.features,
            as_of,
            model,
            address,
            areas,
            output_path,
            allow_uncalibrated=True,
        )
    return scoring.get_score_table(spark, output_path).read().drop("calibrated")


def priority_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's 200 highest-risk residents under the calibrated baseline, with reasons."""
    scoring_dates = [*PERIODS.dates_in(SCORING_DATES, TRAIN, VALIDATION), TODAY]
    data = build_model_data(spark, folder, scoring_dates)
    model = RiskModel.fit(LogisticModel.fit, data.training(), data.replacements)
    model = model.calibrated_on(data.rows(VALIDATION))
    return reasons.build_shortlist(
        model.score(data.features, TODAY, allow_uncalibrated=True)
    )


def risk_stratification_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage from quality checks to monitoring, and return today's scored residents."""
    settings = StratificationSettings(
        SCORING_DATES, PERIODS, RETRAINING_POLICY, allow_uncalibrated=True
    )
    pipeline = Stratification(
        spark, folder, new_scratch_path(spark, "stratification"), settings
    )
    pipeline.run()
    return pipeline.residents()


def _score_holdout(model: Learner, data: ModelData) -> DataFrame:
    scored = model.with_margin(data.inputs(VALIDATION, TEST))
    return scored.select(
        *ROW_KEY, "split", "label", sigmoid(F.col("margin")).alias("p")
    )


def _get_current_inputs(data: ModelData) -> DataFrame:
    return data.inputs().filter(F.col("as_of") == TODAY)
