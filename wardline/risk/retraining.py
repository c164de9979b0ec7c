"""Retraining recommendations. These are advisory: a person decides whether to retrain."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import all_matching_rules
from wardline.risk.cohort import Outcome
from wardline.risk.drift import PSI_THRESHOLD


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining triggers: an annual schedule, a PSI threshold and declared change dates."""

    scheduled_month: int = 1
    psi_limit: float = PSI_THRESHOLD
    declared_changes: tuple[date, ...] = ()


def recommend_retraining(
    months: DataFrame,
    psi: DataFrame,
    control_chart: DataFrame,
    outcome: Outcome,
    policy: RetrainingPolicy,
) -> DataFrame:
    """Return a ``retrain`` flag and the ``reasons`` known at each ``as_of`` in ``months``.

    ``psi`` comes from ``drift.compute_psi`` and ``control_chart`` from
    ``evaluation.build_control_chart``. An alert applies to the month in which its outcomes matured,
    one horizon after the scoring date.
    """
    as_of = F.col("as_of")
    alerts = control_chart.groupBy(as_of.alias("scored_on")).agg(
        F.bool_or("alert").alias("alert")
    )
    reasons = {
        "schedule": F.month(as_of) == policy.scheduled_month,
        "drift": F.col("max_psi") > policy.psi_limit,
        "performance": F.col("alert"),
        "change": as_of.isin(list(policy.declared_changes)),
    }
    return (
        months.withColumn("scored_on", F.add_months(as_of, -outcome.horizon_months))
        .join(alerts, "scored_on", "left")
        .withColumn("max_psi", _latest_max_psi(psi))
        .select("as_of", "max_psi", all_matching_rules(reasons).alias("reasons"))
        .withColumn("retrain", F.col("reasons") != "")
    )


def _latest_max_psi(psi: DataFrame) -> Column:
    """Return the maximum PSI at the latest drift date on or before ``as_of``.

    Collects one value per date to the driver.
    """
    per_date = sorted(psi.groupBy("as_of").agg(F.max("psi")).collect(), reverse=True)
    latest_first = [F.when(F.col("as_of") >= day, max_psi) for day, max_psi in per_date]
    return F.coalesce(*latest_first, F.lit(None).cast("double"))
