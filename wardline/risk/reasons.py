"""Per-person reasons and global feature importance, derived from a model's ``contributions``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.constants import constant
from wardline.operators.ordering import top_n_per_group
from wardline.risk.banding import VISIT_CAPACITY
from wardline.risk.features import MODEL_INPUTS, input_array

N_REASONS = 3

# Plain-language feature descriptions for the professionals who act on a shortlist.
FEATURE_DESCRIPTIONS = {
    "age": "age",
    "deprivation_decile": "deprivation of the neighbourhood",
    "lives_alone": "living arrangements",
    "admissions_12m": "emergency admissions in the last year",
    "ae_visits_12m": "emergency department visits in the last year",
    "falls_12m": "falls in the last year",
    "bed_days_12m": "days in hospital in the last year",
    "care_hours": "weekly hours of care",
    "care_increases_12m": "increases in care in the last year",
    "note_flags": "concerns in the case notes",
    "frailty_scale": "assessed frailty",
    "n_conditions": "number of long-term conditions",
    "n_medicines": "number of medicines",
    "anticholinergic_burden": "anticholinergic medicines",
    "gp_contacts_12m": "family doctor consultations in the last year",
    "gp_trend": "trend in family doctor consultations",
    "frailty_index": "accumulated health deficits",
    "missing_gp": "whether a family doctor holds a record",
    "missing_deprivation": "whether the neighbourhood is known",
    "missing_household": "whether the household is known",
    "missing_assessment": "whether frailty has been assessed",
}


def rank_contributions(explained: DataFrame) -> DataFrame:
    """Explode each row by ``feature``, with ``input_value``, ``contribution``, ``reason_rank``."""
    position = F.col("reason.position")
    exploded = explained.select(
        "*",
        F.posexplode(_sort_inputs_descending(F.col("contributions"))).alias(
            "place", "reason"
        ),
    )
    feature_columns = {
        "feature": F.col("reason.feature"),
        "input_value": input_array()[position],
        "contribution": F.col("contributions")[position],
        "reason_rank": F.col("place") + 1,
    }
    return exploded.withColumns(feature_columns).drop(
        "place", "reason", "contributions"
    )


def top_reasons(contributions: Column, count: int = N_REASONS) -> Column:
    """Return the names of up to ``count`` features with positive contributions, largest first."""
    top = F.slice(_sort_inputs_descending(contributions), 1, count)
    return F.filter(top, lambda reason: reason["negated"] < 0)["feature"]


def build_shortlist(scored: DataFrame, top_n: int = VISIT_CAPACITY) -> DataFrame:
    """Return the ``top_n`` residents by ``p`` per date, with a plain-language ``main_reason``."""
    top = top_n_per_group(
        scored, ["as_of"], [F.desc("p"), "person_id"], top_n, "risk_rank"
    )
    description = F.try_element_at(
        constant(FEATURE_DESCRIPTIONS, "map<string, string>"), F.get("reasons", 0)
    )
    output_columns = ["as_of", "risk_rank", "person_id", "p", "calibrated"]
    return top.select(*output_columns, description.alias("main_reason"))


def importance(explained: DataFrame) -> DataFrame:
    """Compute and rank the mean absolute contribution of each ``feature`` over all rows."""
    mean_abs_exprs = [
        f"coalesce(avg(abs(contributions[{i}])), 0D)" for i in range(len(MODEL_INPUTS))
    ]
    means = F.expr(f"array({', '.join(mean_abs_exprs)})")
    return (
        explained.agg(F.count("*").alias("n_persons"), means.alias("means"))
        .select(
            "*",
            F.posexplode(_sort_inputs_descending(F.col("means"))).alias(
                "place", "input"
            ),
        )
        .select(
            "input.feature",
            "n_persons",
            F.col("means")[F.col("input.position")].alias("importance"),
            (F.col("place") + 1).alias("importance_rank"),
        )
    )


def _sort_inputs_descending(values: Column) -> Column:
    """Sort the features within each row by descending value, then by name, without a shuffle."""
    entries = F.arrays_zip(
        F.transform(values, lambda value: -value).alias("negated"),
        constant(MODEL_INPUTS, "array<string>").alias("feature"),
        constant(list(range(len(MODEL_INPUTS))), "array<int>").alias("position"),
    )
    return F.sort_array(entries)
