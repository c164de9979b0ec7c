"""Model promotion to production: fairness and calibration checks, then a manual sign-off.

A review writes ``flags``, ``fairness`` and ``alerts`` to its output directory. It also writes each
candidate's ``fairness`` metrics and a ``release.json`` with its status to that model's directory.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.risk import evaluation
from wardline.risk.banding import HIGH
from wardline.risk.cohort import ROW_KEY
from wardline.risk.models import RiskModel
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.run_log import RunLog

HELD = "held"
AWAITING_SIGN_OFF = "awaiting_sign_off"

_SIGN_OFF_COLUMNS = {"model": "string", "signed_by": "string", "signed_at": "timestamp"}


def review_models(
    predictions_df: DataFrame,
    attributes_df: DataFrame,
    candidate_models: Mapping[str, tuple[RiskModel, str]],
    output: str,
) -> None:
    """Block the release of any candidate model that is uncalibrated or under-flags a group.

    ``predictions_df`` holds banded test predictions for every ``model``. ``candidate_models`` maps
    each candidate's name to its model and path. Other models are evaluated but not modified.
    """
    spark = predictions_df.sparkSession
    is_flagged = (F.col("band") == HIGH).alias("flagged")
    flags_df = predictions_df.select(
        "model", *ROW_KEY, "label", F.col("score").alias("p"), is_flagged
    )
    report_df = evaluation.build_fairness_report_with_alerts(
        predictions_df, attributes_df, by=["model"]
    )
    fairness_df, _ = run_concurrently(
        spark,
        lambda: files.write_table(report_df, f"{output}/fairness"),
        lambda: files.write_table(flags_df, f"{output}/flags"),
    )

    def review_model(name: str, model: RiskModel, path: str) -> None:
        metrics_df = files.write_table(
            fairness_df.filter(F.col("model") == name), f"{path}/fairness"
        )
        is_fair = metrics_df.filter("under_flagged").isEmpty()
        status = AWAITING_SIGN_OFF if is_fair and model.calibrated else HELD
        release_metadata = {"calibrated": model.calibrated, "status": status}
        files.write_json(spark, f"{path}/release.json", release_metadata)

    run_concurrently(
        spark,
        lambda: files.write_table(
            evaluation.get_fairness_alerts(fairness_df), f"{output}/alerts"
        ),
        *[
            partial(review_model, name, *candidate)
            for name, candidate in candidate_models.items()
        ],
    )


def read_review(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model's fairness metrics with its ``calibrated`` flag and release ``status``."""
    release_metadata = files.read_json(spark, f"{model_path}/release.json")
    fairness_df = spark.read.parquet(f"{model_path}/fairness")
    return fairness_df.withColumns(
        {name: F.lit(value) for name, value in release_metadata.items()}
    )


def sign_off(
    spark: SparkSession, registry_dir: str, model_path: str, signed_by: str
) -> None:
    """Record a model's manual promotion to production. Raise if it is held or unreviewed."""
    release_path = f"{model_path}/release.json"
    status = (
        files.read_json(spark, release_path)["status"]
        if files.exists(spark, release_path)
        else None
    )
    if status != AWAITING_SIGN_OFF:
        raise ValueError(
            f"{model_path} can't be signed off: it is {status or 'not reviewed'}"
        )
    entry = {"model": files.qualify_path(spark, model_path), "signed_by": signed_by}
    _get_sign_off_log(spark, registry_dir).append(
        **entry, signed_at=datetime.now(UTC).isoformat()
    )


def get_production_model(spark: SparkSession, registry_dir: str) -> str | None:
    """Return the path of the most recently signed-off model, or None if there is none."""
    return _get_sign_off_log(spark, registry_dir).last("model", default=None)


def _get_sign_off_log(spark: SparkSession, registry_dir: str) -> RunLog:
    return RunLog(spark, f"{registry_dir}/sign_offs", _SIGN_OFF_COLUMNS)
