"""Feature drift and concept drift relative to the training period.

The PSI, KS and concept drift metrics share ``value_counts``, so the feature table is scanned once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.aggregates import total, integer_divide
from wardline.operators.ordering import with_running_sums
from wardline.operators.shaping import count_distinct_ids, union_by_name
from wardline.sources.scratch import materialize

KEY_FEATURES = (
    "age",
    "admissions_12m",
    "care_hours",
    "frailty_scale",
    "n_conditions",
    "n_medicines",
    "gp_contacts_12m",
    "gp_trend",
    "frailty_index",
)
N_BINS = 10
NULL_BIN = -1

# Conventional population stability index (PSI) threshold for a significant shift.
PSI_THRESHOLD = 0.2

# Floor for bin proportions, since an empty bin would make the PSI infinite.
_MIN_PROPORTION = 0.0001

# With fewer events per code, sampling noise alone can push the PSI over the threshold.
_MIN_EVENTS_PER_CODE = 25
_BASELINE_MONTHS = 12


def value_counts(
    features: DataFrame,
    is_baseline: Column,
    feature_names: Sequence[str] = KEY_FEATURES,
) -> DataFrame:
    """Count rows, labelled rows and positives per feature, value and ``as_of``.

    Baseline dates are grouped under a null ``as_of``.
    """
    unpivoted = features.withColumn(
        "as_of", F.when(~is_baseline, F.col("as_of"))
    ).unpivot(
        ["as_of", "label"],
        [F.col(name).cast("double").alias(name) for name in feature_names],
        "feature",
        "value",
    )
    counts = unpivoted.groupBy("feature", "as_of", "value").agg(
        F.count("*").alias("n_rows"),
        F.count("label").alias("n_labelled"),
        total("label").alias("n_positive"),
    )
    return materialize(counts)


def compute_psi(counts: DataFrame) -> DataFrame:
    """Compute the PSI per non-baseline date and feature, binned by the baseline deciles."""
    proportions = F.array(
        [
            total(F.when(F.col("bin") == bin_index, F.col("n_rows"))) / F.sum("n_rows")
            for bin_index in (NULL_BIN, *range(N_BINS))
        ]
    )
    terms = F.zip_with("actual", "expected", _psi_term)
    return (
        _with_bins(counts)
        .groupBy("feature", "as_of")
        .agg(proportions.alias("actual"))
        .withColumn("expected", _baseline_value(F.col("actual"), "feature"))
        .filter(~_is_baseline() & F.isnotnull("expected"))
        .select(
            "as_of",
            "feature",
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term).alias("psi"),
            F.col("expected")[0].alias("baseline_missing_rate"),
            F.col("actual")[0].alias("missing_rate"),
        )
    )


def compute_ks_distances(counts: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance to the baseline, ignoring nulls."""
    group_cols = ["as_of", "feature"]
    n_values = F.when(F.isnotnull("value"), F.col("n_rows"))
    current = counts.filter(~_is_baseline()).select(
        *group_cols, "value", n_values.alias("n_current")
    )
    dates = current.groupBy("feature").agg(F.collect_set("as_of").alias("dates"))
    baseline = (
        counts.filter(_is_baseline())
        .join(dates, "feature")
        .select(
            F.explode("dates").alias("as_of"),
            "feature",
            "value",
            n_values.alias("n_baseline"),
        )
    )
    count_cols = ["n_baseline", "n_current"]
    count_aggs = [total(name).alias(name) for name in count_cols]
    merged = (
        union_by_name([baseline, current])
        .groupBy(*group_cols, "value")
        .agg(*count_aggs)
    )
    baseline_cdf, current_cdf = (
        F.try_divide(f"running_{name}", f"total_{name}") for name in count_cols
    )
    return (
        with_running_sums(merged, group_cols, ["value"], count_cols)
        .groupBy(group_cols)
        .agg(*count_aggs, F.max(F.abs(baseline_cdf - current_cdf)).alias("ks_distance"))
    )


def compute_concept_drift(counts: DataFrame) -> DataFrame:
    """Compare the outcome rate with the baseline rate per non-baseline date, feature and bin."""
    return (
        _with_bins(counts)
        .filter(F.col("n_labelled") > 0)
        .groupBy("as_of", "feature", "bin")
        .agg(
            F.sum("n_labelled").alias("n_rows"),
            (F.sum("n_positive") / F.sum("n_labelled")).alias("outcome_rate"),
        )
        .withColumn(
            "baseline_rate", _baseline_value(F.col("outcome_rate"), "feature", "bin")
        )
        .withColumn("rate_ratio", F.try_divide("outcome_rate", "baseline_rate"))
        .filter(~_is_baseline())
    )


def compute_coding_drift(events: DataFrame) -> DataFrame:
    """Compute the PSI of the code distribution per event kind and month against the prior year.

    Features drift only gradually after a feed changes its coding; this identifies the month of the
    change. ``psi`` is null without earlier events, and low-volume months are never ``shifted``.
    """
    coded_events = events.filter(F.isnotnull("code") & F.isnotnull("event_date"))
    month = F.trunc("event_date", "month").alias("event_month")
    month_offset = F.col("months_on")
    n_events = F.col("n_events")
    n_baseline = F.col("n_before")
    group_cols = ["kind", "event_month"]
    group_window = Window.partitionBy(group_cols)
    proportions = [
        F.try_divide(n, F.sum(n).over(group_window)) for n in (n_events, n_baseline)
    ]
    psi = F.when(F.sum(n_baseline) > 0, F.sum("divergence"))
    has_enough_events = F.least(
        F.sum(n_events), F.sum(n_baseline)
    ) >= _MIN_EVENTS_PER_CODE * F.count("*")
    return (
        count_distinct_ids(
            coded_events.select("event_id", "kind", "code", month), "event_id", "n"
        )
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_MONTHS)))
        )
        .groupBy(
            "kind",
            F.add_months("event_month", month_offset).alias("event_month"),
            "code",
        )
        .agg(
            total(F.when(month_offset == 0, F.col("n"))).alias("n_events"),
            total(F.when(month_offset > 0, F.col("n"))).alias("n_before"),
        )
        .withColumn("divergence", _psi_term(*proportions))
        .groupBy(group_cols)
        .agg(
            F.sum(n_events).alias("n_events"),
            F.count_if(n_events > 0).alias("n_codes"),
            F.count_if(n_baseline == 0).alias("n_new_codes"),
            psi.alias("psi"),
            (has_enough_events & (psi > PSI_THRESHOLD)).alias("shifted"),
        )
        .filter(n_events > 0)
    )


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        F.greatest(p, F.lit(_MIN_PROPORTION)) for p in (actual, expected)
    )
    return (actual - expected) * F.log(actual / expected)


def _with_bins(counts: DataFrame) -> DataFrame:
    """Add ``bin``: the number of the feature's distinct baseline deciles below the value."""
    baseline = counts.filter(_is_baseline() & F.isnotnull("value"))

    def decile_index(n_values: Column) -> Column:
        decile = integer_divide(n_values * N_BINS, F.col("total_n_rows"))
        return F.least(decile, F.lit(N_BINS - 1))

    running_count = F.col("running_n_rows")
    cut_points = (
        with_running_sums(baseline, ["feature"], ["value"], ["n_rows"])
        .filter(
            decile_index(running_count) > decile_index(running_count - F.col("n_rows"))
        )
        .groupBy("feature")
        .agg(F.collect_list("value").alias("cuts"))
    )
    n_cuts_below = F.array_size(F.filter("cuts", lambda cut: cut < F.col("value")))
    bin_index = F.when(F.isnull("value"), NULL_BIN).otherwise(
        F.coalesce(n_cuts_below, F.lit(0))
    )
    return (
        counts.join(cut_points, "feature", "left")
        .withColumn("bin", bin_index)
        .drop("cuts")
    )


def _is_baseline() -> Column:
    return F.isnull("as_of")


def _baseline_value(value: Column, *partition_cols: str) -> Column:
    """Return the baseline row's value within a window partition that has one row per date."""
    return F.max(F.when(_is_baseline(), value)).over(
        Window.partitionBy(*partition_cols)
    )
