"""Exploratory data analysis of the care feeds and the feature table, run before model training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.aggregates import distinct_sketch, pearson
from wardline.functions.constants import constant
from wardline.functions.dates import age_on
from wardline.operators.shaping import (
    ALL,
    explode_segments,
    count_distinct_ids,
    unpivot_entries,
    coalesce_unknown,
    union_by_name,
)
from wardline.risk.clinical import (
    FRAILTY_SCALE_RANGE,
    ADMISSION_KINDS,
    WEEKLY_HOURS_RANGE,
)
from wardline.risk.cohort import MAX_PLAUSIBLE_AGE, age_band

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def find_rule_violations(
    person: DataFrame,
    events: DataFrame,
    today: date,
    dependents: DataFrame | None = None,
) -> DataFrame:
    """Return one row per data quality ``rule`` and violating row, with the ``observed`` value."""
    kind, amount = F.col("kind"), F.col("amount")
    age_range = (0, MAX_PLAUSIBLE_AGE)
    stay_days = F.datediff("end_date", "event_date")
    event_rules = {
        "negative_stay": F.when(
            kind.isin(*ADMISSION_KINDS) & (stay_days < 0), stay_days
        ),
        "care_hours": F.when(
            kind == "care_package", _out_of_range_value(amount, WEEKLY_HOURS_RANGE)
        ),
        "frailty_scale": F.when(
            kind == "assessment", _out_of_range_value(amount, FRAILTY_SCALE_RANGE)
        ),
    }
    checks = [
        (
            person,
            "person_id",
            {
                "person_age": _out_of_range_value(
                    age_on(F.col("dob"), F.lit(today)), age_range
                )
            },
        ),
        (events, "event_id", event_rules),
    ]
    if dependents is not None:
        checks.append(
            (
                dependents,
                "id",
                {"dependent_age": _out_of_range_value(F.col("age"), age_range)},
            )
        )
    results = union_by_name(
        table.select(
            F.col(key).alias("row_id"),
            unpivot_entries(
                "rule", {rule: {"observed": value} for rule, value in rules.items()}
            ),
        )
        for table, key, rules in checks
    )
    return (
        results.filter(F.isnotnull("observed"))
        .select("rule", "row_id", "observed")
        .distinct()
    )


def compute_arrival_lags(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute percentiles of the lag in days from ``event_date`` to ``recorded_at`` per feed.

    Events are counted per lag, whose cardinality is bounded by the date range, so no quantile
    sketch is needed.
    """
    lag = F.datediff(F.col("recorded_at").cast("date"), "event_date").alias("lag")
    lags = events.filter(F.isnotnull("event_date")).select("event_id", "feed", lag)
    n_events = F.col("n_events")
    feed_window = Window.partitionBy("feed")
    reaches_percentile = F.col("up_to_here") * 100 >= F.col("in_feed") * F.col("pct")
    return (
        count_distinct_ids(lags, "event_id", "n_events")
        .withColumn("up_to_here", F.sum(n_events).over(feed_window.orderBy("lag")))
        .withColumn("in_feed", F.sum(n_events).over(feed_window))
        .withColumn("pct", F.explode(constant(percentiles, "array<int>")))
        .groupBy("feed", "pct")
        .agg(
            F.sum(n_events).alias("n_events"),
            F.max("lag").alias("max_lag_days"),
            F.min(F.when(reaches_percentile, F.col("lag"))).alias("lag_days"),
        )
    )


def estimate_feed_coverage(events: DataFrame) -> DataFrame:
    """Estimate distinct people per feed, monthly and overall, by merging HyperLogLog sketches."""
    monthly_sketches = (
        events.filter(F.isnotnull("person_id") & F.isnotnull("event_date"))
        .groupBy("feed", F.trunc("event_date", "month").alias("month"))
        .agg(distinct_sketch(F.col("person_id")).alias("sketch"))
    )
    year_month = F.regexp_replace(F.col("month").cast("string"), "-01$", "")
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(year_month, F.lit(ALL)))
        )
        .groupBy("feed", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_persons"))
    )


def compute_feature_quantiles(
    features: DataFrame,
    feature_names: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of each feature's non-null values per scoring date."""
    probabilities = constant(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )
    summaries = {
        name: {
            "n_values": F.count(name),
            "found": F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).cast(
                "array<double>"
            ),
        }
        for name in feature_names
    }
    percentile_map = F.map_from_arrays(constant(percentiles, "array<int>"), "found")
    return (
        features.groupBy("as_of")
        .agg(unpivot_entries("feature", summaries))
        .select("*", F.explode(percentile_map).alias("pct", "quantile_value"))
        .select("as_of", "feature", "pct", "n_values", "quantile_value")
    )


def compute_null_rates(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's null rate, per deprivation decile and overall.

    The overall row also has the correlation between missingness and the decile, which is
    derived from the per-decile counts to avoid a second pass.
    """
    counts = {
        name: {"n_rows": F.count("*"), "n_missing": F.count("*") - F.count(name)}
        for name in feature_names
    }
    decile = F.col("deprivation_decile")
    n_rows = F.col("n_rows")
    n_missing = F.col("n_missing")

    def weighted_sum(count: Column, power: int = 0) -> Column:
        weighted = count.cast("decimal(19,0)") * F.pow(decile, power).cast("int")
        return F.sum(weighted).cast("decimal(18,0)")

    n = weighted_sum(n_rows)
    missing_sum = weighted_sum(n_missing)
    decile_sum = weighted_sum(n_rows, 1)
    correlation = pearson(
        covariance=n * weighted_sum(n_missing, 1) - missing_sum * decile_sum,
        variance_a=n * missing_sum - missing_sum * missing_sum,
        variance_b=n * weighted_sum(n_rows, 2) - decile_sum * decile_sum,
    )
    return (
        features.groupBy(decile)
        .agg(unpivot_entries("feature", counts))
        .withColumn("segment", F.explode(F.array(coalesce_unknown(decile), F.lit(ALL))))
        .groupBy("feature", "segment")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_missing).alias("n_missing"),
            (F.sum(n_missing) / F.sum(n_rows)).alias("missing_rate"),
            F.when(F.col("segment") == ALL, correlation).alias("decile_correlation"),
        )
    )


def compute_outcome_rates_by_segment(labelled: DataFrame) -> DataFrame:
    """Compute outcome rates overall and separately by age band, deprivation decile and district."""
    dimensions = {
        "age_band": age_band(F.col("age")),
        "deprivation_decile": F.col("deprivation_decile"),
        "district": F.col("district"),
        ALL: F.lit(ALL),
    }
    segments = explode_segments(labelled.filter(F.isnotnull("label")), dimensions)
    return segments.groupBy("dimension", "segment").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("person_id").alias("n_persons"),
        F.sum("label").alias("n_positive"),
        F.avg("label").alias("outcome_rate"),
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute the class proportion and balanced class weight per ``split`` and label."""
    n_rows = F.col("n_rows")
    n_in_split = F.sum(n_rows).over(Window.partitionBy("split"))
    counts = df.groupBy("split", "label").agg(F.count("*").alias("n_rows"))
    return counts.withColumns(
        {"share": n_rows / n_in_split, "weight": n_in_split / (2 * n_rows)}
    )


def _out_of_range_value(value: Column, bounds: tuple[int, int]) -> Column:
    return F.when(~value.between(*bounds), value)
