"""Model evaluation metrics. Every input row must have a ``score`` and a non-null ``label``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import age_on
from wardline.operators.ordering import with_running_sums
from wardline.operators.shaping import explode_segments, alias_columns, unpivot_entries
from wardline.risk.banding import HIGH, VISIT_CAPACITY, filter_valid_scores
from wardline.risk.cohort import Outcome, age_band, with_labels

CALIBRATION_BINS = 10
CONTROL_PERIODS = 6
CONTROL_SIGMAS = 3

# A group is under-flagged if its recall is below this fraction of the other groups' recall (the
# four-fifths rule) and the gap exceeds this many standard errors.
MIN_RECALL_RATIO = 0.8
Z_SCORE_THRESHOLD = 3
# Below this ratio, a group is under-flagged regardless of its z-score, provided that it and the
# other groups combined each have at least this many positives.
SEVERE_RECALL_RATIO = 0.5
SEVERE_MIN_POSITIVES = 100

# Keeps floating-point noise on a flat series from raising an alert.
_ALERT_TOLERANCE = 1e-9


def get_matured_scores(
    risk_scores: DataFrame, events: DataFrame, outcome: Outcome
) -> DataFrame:
    """Return the valid scores whose outcome window is complete, with their ``label``."""
    mature_scores = filter_valid_scores(risk_scores).filter(outcome.is_mature())
    return with_labels(mature_scores, events, outcome).drop("first_event_date")


def count_by_score(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and ``n_positive`` per group and distinct score."""
    return labelled.groupBy(*by, "score").agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("n_positive")
    )


def pr_auc(labelled: DataFrame, by: Sequence[str] = ("as_of",)) -> DataFrame:
    """Compute the exact area under the precision-recall curve per group; null without positives.

    Uses the trapezoidal rule with one point per distinct score. The curve starts at recall 0
    with the first point's precision.
    """
    points = with_running_sums(
        count_by_score(labelled, by), by, [F.desc("score")], ["n_rows", "n_positive"]
    )
    n_flagged = F.col("running_n_rows")
    n_true_positive = F.col("running_n_positive")
    precision = n_true_positive / n_flagged
    prev_precision = F.try_divide(
        n_true_positive - F.col("n_positive"), n_flagged - F.col("n_rows")
    )
    trapezoid_area = (
        F.col("n_positive") * (precision + F.coalesce(prev_precision, precision)) / 2
    )
    return points.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_positive").alias("n_positive"),
        F.try_divide(F.sum(trapezoid_area), F.sum("n_positive")).alias("pr_auc"),
    )


def compute_metrics_at_capacity(
    banded: DataFrame,
    by: Sequence[str] = ("as_of",),
    visit_capacity: int = VISIT_CAPACITY,
) -> DataFrame:
    """Compute precision and recall per group for the top ``visit_capacity`` and the High band."""
    metrics_by_capacity = {
        f"top_{visit_capacity}": _flag_metrics(F.col("risk_rank") <= visit_capacity),
        "high_band": _flag_metrics(_is_high_band()),
    }
    return banded.groupBy(*by).agg(unpivot_entries("capacity", metrics_by_capacity))


def compute_summary_metrics(
    banded: DataFrame, by: Sequence[str] = ("as_of",)
) -> DataFrame:
    """Compute ``pr_auc``, the High band's ``precision`` and ``recall``, and the ``brier`` score."""
    high_band_metrics = _flag_metrics(_is_high_band())
    metrics = banded.groupBy(*by).agg(
        high_band_metrics["precision_at_k"].alias("precision"),
        high_band_metrics["recall_at_k"].alias("recall"),
        _brier_score().alias("brier"),
    )
    return pr_auc(banded, by).join(metrics, list(by))


def build_calibration_report(
    labelled: DataFrame, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed risk in equal-width bins 1 to ``n_bins``; bin 0 is overall."""
    # Comparing with each edge is exact, whereas multiplying can round a score into the next bin.
    bin_index = sum(
        (F.col("score") >= edge / n_bins).cast("int") for edge in range(n_bins)
    )
    return (
        labelled.withColumn("bin", F.explode(F.array(F.lit(0), bin_index)))
        .groupBy("bin")
        .agg(
            F.count("*").alias("n_rows"),
            *_calibration_metrics(),
            _brier_score().alias("brier"),
        )
    )


def build_fairness_report(
    banded: DataFrame, attributes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Report calibration and the High band's recall and precision per population segment.

    ``attributes`` is the output of ``circumstances.get_protected_attributes``. All segments share
    one threshold, so low recall indicates that a group is under-flagged.
    """
    segments = _aggregate_by_protected_segment(
        banded, attributes, by, _calibration_sums()
    )
    return segments.groupBy(*by, "dimension", "segment").agg(*_fairness_measures())


def detect_under_flagging(
    banded: DataFrame, attributes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each segment's recall with the rest of its dimension to detect under-flagging.

    One event can label up to twelve monthly rows for a person, so the standard error is based on
    people rather than rows. This is conservative and raises fewer alerts.
    """
    metrics = {
        "n_positive": F.sum("n_positive"),
        "flag_recall": _ratio("n_caught", "n_positive"),
    }
    segments = _aggregate_by_protected_segment(
        banded.filter(F.col("label") == 1), attributes, by, {}
    )
    comparison = _compare_segment_recall(segments, by, alias_columns(metrics))
    count_cols = ["n_positive", "n_persons", "n_caught"]
    recall_cols = ["flag_recall", F.col("other_recall").alias("others_recall")]
    return comparison.select(
        *by, "dimension", "segment", *count_cols, *recall_cols, "z", "under_flagged"
    )


def build_fairness_report_with_alerts(
    banded: DataFrame, attributes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the fairness report with ``other_recall``, ``z`` and ``under_flagged`` per segment."""
    segments = _aggregate_by_protected_segment(
        banded, attributes, by, _calibration_sums()
    )
    return _compare_segment_recall(segments, by, _fairness_measures())


def get_fairness_alerts(report: DataFrame) -> DataFrame:
    """Filter ``build_fairness_report_with_alerts`` to under-flagged segments and add thresholds."""
    thresholds = {
        "least_recall_ratio": MIN_RECALL_RATIO,
        "least_standard_errors": Z_SCORE_THRESHOLD,
        "glaring_recall_ratio": SEVERE_RECALL_RATIO,
        "glaring_positives": SEVERE_MIN_POSITIVES,
    }
    threshold_cols = {name: F.lit(value) for name, value in thresholds.items()}
    return report.filter("under_flagged").withColumns(threshold_cols)


def build_control_chart(banded: DataFrame) -> DataFrame:
    """Compare monthly metrics with control limits from prior months; only drops set ``alert``."""
    metrics = compute_summary_metrics(banded).unpivot(
        "as_of", ["pr_auc", "precision", "recall"], "metric", "metric_value"
    )
    value = F.col("metric_value")
    trailing_window = (
        Window.partitionBy("metric").orderBy("as_of").rowsBetween(-CONTROL_PERIODS, -1)
    )
    centre = F.when(
        F.count(value).over(trailing_window) == CONTROL_PERIODS,
        F.avg(value).over(trailing_window),
    )
    margin = CONTROL_SIGMAS * F.stddev_samp(value).over(trailing_window)
    limits = {
        "centre": centre,
        "lower_limit": centre - margin,
        "upper_limit": centre + margin,
    }
    is_below_limit = F.col("lower_limit") - value > _ALERT_TOLERANCE
    return metrics.withColumns(limits).withColumn(
        "alert", is_below_limit.eqNullSafe(True)
    )


def _compare_segment_recall(
    segments: DataFrame, by: Sequence[str], metrics: Sequence[Column]
) -> DataFrame:
    """Aggregate ``metrics`` per segment and test each segment for under-flagging.

    ``metrics`` must include ``n_positive`` and ``flag_recall``.
    """
    dimension_window = Window.partitionBy(*by, "dimension")
    is_positive = F.col("n_positive") > 0

    def sum_other_segments(count_col: str) -> Column:
        return F.sum(count_col).over(dimension_window) - F.col(count_col)

    recall = F.col("flag_recall")
    other_recall = F.col("other_recall")
    pooled_recall = F.try_divide(
        F.sum("n_caught").over(dimension_window),
        F.sum("n_positive").over(dimension_window),
    )
    inverse_size_sum = sum(
        F.try_divide(F.lit(1), n)
        for n in ("n_persons", sum_other_segments("n_persons"))
    )
    z = F.try_divide(
        recall - other_recall,
        F.sqrt(pooled_recall * (1 - pooled_recall) * inverse_size_sum),
    )
    has_enough_positives = (
        F.least("n_positive", sum_other_segments("n_positive")) >= SEVERE_MIN_POSITIVES
    )
    is_under_flagged = (recall < MIN_RECALL_RATIO * other_recall) & (
        z < -Z_SCORE_THRESHOLD
    )
    is_under_flagged |= (
        recall < SEVERE_RECALL_RATIO * other_recall
    ) & has_enough_positives
    return (
        segments.groupBy(*by, "dimension", "segment")
        .agg(
            *metrics,
            F.count_distinct(F.when(is_positive, F.col("person_id"))).alias(
                "n_persons"
            ),
            F.sum("n_caught").alias("n_caught"),
        )
        .withColumn(
            "other_recall",
            F.try_divide(
                sum_other_segments("n_caught"), sum_other_segments("n_positive")
            ),
        )
        .withColumns({"z": z, "under_flagged": is_under_flagged.eqNullSafe(True)})
    )


def _fairness_measures() -> list[Column]:
    return [
        *[F.sum(name).alias(name) for name in ("n_rows", "n_positive", "n_flagged")],
        _ratio("n_caught", "n_positive").alias("flag_recall"),
        _ratio("n_caught", "n_flagged").alias("flag_precision"),
        _ratio("score_sum", "n_scores").alias("mean_score"),
        _ratio("label_sum", "n_labels").alias("outcome_rate"),
    ]


def _calibration_sums() -> dict[str, Column]:
    return {
        "score_sum": F.sum("score"),
        "n_scores": F.count("score"),
        "label_sum": F.sum("label"),
        "n_labels": F.count("label"),
    }


def _aggregate_by_protected_segment(
    banded: DataFrame,
    attributes: DataFrame,
    by: Sequence[str],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute row counts and ``extra_aggs`` per person, ``dimension`` and ``segment``.

    Each person's monthly rows are aggregated straight after the join, reusing its partitioning,
    before being exploded by dimension.
    """
    dimensions = ("deprivation_decile", "age_band", "ethnicity", "sex")
    high_band_metrics = _flag_metrics(_is_high_band())
    counts = {
        name: high_band_metrics[name]
        for name in ("n_positive", "n_flagged", "n_caught")
    }
    per_person = (
        banded.join(attributes, "person_id", "left")
        .withColumn("_age", age_on(F.col("dob"), F.col("as_of")))
        .withColumn("age_band", age_band(F.col("_age")))
        .groupBy(*dict.fromkeys([*by, "person_id", *dimensions]))
        .agg(
            F.count("*").alias("n_rows"),
            *alias_columns(counts),
            *alias_columns(extra_aggs),
        )
    )
    return explode_segments(per_person, {name: F.col(name) for name in dimensions})


def _ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def _is_high_band() -> Column:
    return F.col("band") == HIGH


def _flag_metrics(is_flagged: Column) -> dict[str, Column]:
    is_positive = F.col("label") == 1
    n_flagged = F.count_if(is_flagged)
    n_positive = F.count_if(is_positive)
    n_true_positive = F.count_if(is_flagged & is_positive)
    return {
        "n_flagged": n_flagged,
        "n_positive": n_positive,
        "n_caught": n_true_positive,
        "precision_at_k": F.try_divide(n_true_positive, n_flagged),
        "recall_at_k": F.try_divide(n_true_positive, n_positive),
    }


def _calibration_metrics() -> list[Column]:
    return [F.avg("score").alias("mean_score"), F.avg("label").alias("outcome_rate")]


def _brier_score() -> Column:
    error = F.col("score") - F.col("label")
    return F.avg(error * error)
