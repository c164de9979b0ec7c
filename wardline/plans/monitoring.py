"""Monthly monitoring job. Writes metrics and retraining recommendations; never modifies a model."""

from pyspark.sql import DataFrame

from wardline.risk import drift, evaluation
from wardline.risk.banding import with_bands
from wardline.risk.cohort import SplitPeriods
from wardline.risk.retraining import RetrainingPolicy, recommend_retraining
from wardline.session import run_concurrently
from wardline.sources import files


def run_monitoring(
    features_df: DataFrame,
    scores_df: DataFrame,
    events_df: DataFrame,
    attributes_df: DataFrame,
    periods: SplitPeriods,
    policy: RetrainingPolicy,
    output: str,
) -> DataFrame:
    """Check feature drift and production scores, and recommend per month whether to retrain.

    Writes ``drift_psi``, ``drift_ks``, ``drift_concept``, ``backtest``, ``fairness``, ``alerts``
    and ``recommendations``. Late-arriving events alter past months, so each is fully overwritten.
    """
    spark = features_df.sparkSession

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return files.write_table(df, f"{output}/{name}")

    def check_drift() -> DataFrame:
        counts_df = drift.value_counts(features_df, periods.is_training())
        psi_df, *_ = run_concurrently(
            spark,
            lambda: write_report("drift_psi", drift.compute_psi(counts_df)),
            lambda: write_report("drift_ks", drift.compute_ks_distances(counts_df)),
            lambda: write_report(
                "drift_concept", drift.compute_concept_drift(counts_df)
            ),
        )
        return psi_df

    def evaluate_scores() -> DataFrame:
        banded_df = with_bands(
            evaluation.get_matured_scores(scores_df, events_df, periods.outcome)
        )
        fairness_df = evaluation.build_fairness_report_with_alerts(
            banded_df, attributes_df
        )
        control_chart_df, _ = run_concurrently(
            spark,
            lambda: write_report("backtest", evaluation.build_control_chart(banded_df)),
            lambda: write_report(
                "alerts",
                evaluation.get_fairness_alerts(write_report("fairness", fairness_df)),
            ),
        )
        return control_chart_df

    psi_df, control_chart_df = run_concurrently(spark, check_drift, evaluate_scores)
    months_df = scores_df.select("as_of").distinct()
    recommendations_df = recommend_retraining(
        months_df, psi_df, control_chart_df, periods.outcome, policy
    )
    return write_report("recommendations", recommendations_df)
