"""Model training and comparison jobs. Models are only promoted by ``release.sign_off``.

A training run writes the following to its output folder::

    models/<name>     each model with its calibration, imputation values and release status
    predictions       the validation and test predictions used to compute the metrics
    flags             the test rows flagged by each model
    fairness          test metrics by deprivation, ethnicity, sex and age
    alerts            the groups that a model under-flags
    report            the metrics and the recommended model
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.operators.shaping import union_by_name
from wardline.plans import release
from wardline.risk import evaluation
from wardline.risk.banding import with_bands
from wardline.risk.cohort import ROW_KEY, TEST, VALIDATION
from wardline.risk.learners import BoostedTrees, LogisticModel, TrainingSet
from wardline.risk.models import FitFunction, ModelData, RiskModel, select_best_model
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.tables import create_small_dataframe

BASELINE, PRIMARY = "logistic", "trees"

_EMPTY_METRICS = Row(
    n_rows=0, n_positive=0, pr_auc=None, precision=None, recall=None, brier=None
)
_TRAINING_REPORT_SCHEMA = """
    model string, n_train bigint, n_validation bigint, n_test bigint, test_positives bigint,
    validation_pr_auc double, test_pr_auc double, test_recall double, test_precision double,
    test_brier double, recommended boolean
"""
_CHALLENGE_REPORT_SCHEMA = """
    model string, trained_to date, n_train bigint, n_test bigint, test_positives bigint,
    test_pr_auc double, test_recall double, status string
"""


def run_training(
    data: ModelData,
    attributes: DataFrame,
    output_dir: str,
    baseline: FitFunction = LogisticModel.fit,
    primary: FitFunction = BoostedTrees.fit,
) -> DataFrame:
    """Fit both models, calibrate them on the validation set and evaluate them on the test set.

    ``attributes`` comes from ``circumstances.get_protected_attributes``. Model selection uses only
    the validation set. The output folder is published only once complete. It must not already
    exist, because an existing folder may contain the production model.
    """
    spark = data.features.sparkSession
    training_set = data.training()
    fit_fns = {BASELINE: baseline, PRIMARY: primary}

    def train_and_save(fit_fn: FitFunction, path: str) -> RiskModel:
        model = RiskModel.fit(fit_fn, training_set, data.replacements).calibrated_on(
            data.rows(VALIDATION)
        )
        model.save(spark, path)
        return model

    with files.creating(spark, output_dir) as staging_dir:
        paths = {name: f"{staging_dir}/models/{name}" for name in fit_fns}
        tasks = [
            partial(train_and_save, fit_fn, paths[name])
            for name, fit_fn in fit_fns.items()
        ]
        models = dict(zip(fit_fns, run_concurrently(spark, *tasks)))
        predictions = _predict(models, data.rows(VALIDATION, TEST), staging_dir)
        test_predictions = predictions.filter(F.col("split") == TEST)
        saved_models = {name: (model, paths[name]) for name, model in models.items()}
        metrics, _ = run_concurrently(
            spark,
            lambda: _collect_metrics(predictions),
            lambda: release.review_models(
                test_predictions, attributes, saved_models, staging_dir
            ),
        )
        report = create_small_dataframe(
            spark,
            _build_training_report_rows(metrics, training_set.n_rows),
            _TRAINING_REPORT_SCHEMA,
        )
        files.write_table(report, f"{staging_dir}/report")
    return report


def get_recommended_model(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the model recommended by the training run in ``output_dir``."""
    report = spark.read.schema(_TRAINING_REPORT_SCHEMA).parquet(f"{output_dir}/report")
    return f"{output_dir}/models/{report.filter('recommended').first().model}"


def train_version(
    data: ModelData, trained_to: date, path: str, fit_fn: FitFunction = BoostedTrees.fit
) -> RiskModel:
    """Fit, calibrate and save a new model version using labelled rows up to ``trained_to``.

    Calibration uses the latest training date, unweighted. These rows are in-sample, but the
    outcome window of any later scoring date would overlap the evaluation period.
    """
    is_training_row = (F.col("as_of") <= trained_to) & F.isnotnull("label")
    training_set = TrainingSet.of(data.inputs().filter(is_training_row))
    calibration_df = data.rows().filter(
        is_training_row & (F.col("as_of") == training_set.last_date)
    )
    uncalibrated_model = RiskModel(
        fit_fn(training_set), data.replacements, trained_to, training_set.n_rows
    )
    model = uncalibrated_model.calibrated_on(calibration_df)
    model.save(data.features.sparkSession, path)
    return model


def review_version(
    name: str, path: str, data: ModelData, attributes: DataFrame, output_dir: str
) -> None:
    """Run the release review for a single saved model on the held-out test set."""
    model = RiskModel.load(data.features.sparkSession, path)
    release.review_models(
        _predict_test_set({name: model}, data, output_dir),
        attributes,
        {name: (model, path)},
        output_dir,
    )


def run_challenge(
    champion: RiskModel,
    challenger_path: str,
    data: ModelData,
    attributes: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Compare a saved challenger with the champion on a test set held out from both.

    The champion stays 'in_service' either way; a better challenger is 'awaiting_sign_off'. Fairness
    metrics are computed for both. A challenger that fails its release review can't be signed off.
    """
    challenger = RiskModel.load(data.features.sparkSession, challenger_path)
    models = {"champion": champion, "challenger": challenger}
    new_models = {"challenger": (challenger, challenger_path)}
    test_predictions = _predict_test_set(models, data, output_dir)
    metrics, _ = run_concurrently(
        data.features.sparkSession,
        lambda: _collect_metrics(test_predictions),
        lambda: release.review_models(
            test_predictions, attributes, new_models, output_dir
        ),
    )
    champion_metrics, challenger_metrics = (
        metrics.get((name, TEST), _EMPTY_METRICS) for name in models
    )
    is_better = (
        challenger_metrics.pr_auc is not None
        and challenger_metrics.pr_auc > champion_metrics.pr_auc
    )
    statuses = ["in_service", release.AWAITING_SIGN_OFF if is_better else "rejected"]
    rows = [
        (
            name,
            model.trained_to,
            model.n_train,
            *test_metrics[:2],
            test_metrics.pr_auc,
            test_metrics.recall,
            status,
        )
        for (name, model), test_metrics, status in zip(
            models.items(), (champion_metrics, challenger_metrics), statuses
        )
    ]
    report = create_small_dataframe(
        data.features.sparkSession, rows, _CHALLENGE_REPORT_SCHEMA
    )
    return files.write_table(report, f"{output_dir}/report")


def _predict_test_set(
    models: Mapping[str, RiskModel], data: ModelData, output_dir: str
) -> DataFrame:
    training_cutoff = data.periods.outcome.last_start(data.periods.test_from)
    for name, model in models.items():
        if model.trained_to and model.trained_to > training_cutoff:
            raise ValueError(f"the {name} has learnt from outcomes in the test period")
    return _predict(models, data.rows(TEST), output_dir)


def _predict(
    models: Mapping[str, RiskModel], df: DataFrame, output_dir: str
) -> DataFrame:
    """Write each model's predictions and return them with risk bands per model and split."""
    predictions = union_by_name(
        model.with_p(df).select(
            F.lit(name).alias("model"),
            "split",
            *ROW_KEY,
            "label",
            F.col("p").alias("score"),
        )
        for name, model in models.items()
    )
    return with_bands(
        files.write_table(predictions, f"{output_dir}/predictions"), ["model", "split"]
    )


def _collect_metrics(predictions: DataFrame) -> dict[tuple[str, str], Row]:
    metrics = evaluation.compute_summary_metrics(predictions, ["model", "split"])
    keyed_metrics = metrics.select("model", "split", F.struct(*_EMPTY_METRICS.asDict()))
    return {
        (model, split): split_metrics
        for model, split, split_metrics in keyed_metrics.collect()
    }


def _build_training_report_rows(
    metrics: Mapping[tuple[str, str], Row], n_train: int
) -> list[tuple]:
    validation_metrics = {
        name: metrics.get((name, VALIDATION), _EMPTY_METRICS)
        for name in (BASELINE, PRIMARY)
    }
    best_model_name = select_best_model(
        {BASELINE: validation_metrics[BASELINE].pr_auc},
        {PRIMARY: validation_metrics[PRIMARY].pr_auc},
    )
    rows = []
    for name in (BASELINE, PRIMARY):
        test_metrics = metrics.get((name, TEST), _EMPTY_METRICS)
        counts = (
            n_train,
            validation_metrics[name].n_rows,
            test_metrics.n_rows,
            test_metrics.n_positive,
        )
        scores = (
            validation_metrics[name].pr_auc,
            test_metrics.pr_auc,
            test_metrics.recall,
            test_metrics.precision,
            test_metrics.brier,
        )
        rows.append((name, *counts, *scores, name == best_model_name))
    return rows
