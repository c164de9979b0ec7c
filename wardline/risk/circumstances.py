"""Neighbourhood, household and case note features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.aggregates import integer_divide
from wardline.functions.notes import mentions_any
from wardline.functions.personal import gender_code, clean_street_line
from wardline.functions.text import normalise_code, trimmed
from wardline.operators.shaping import alias_columns
from wardline.operators.skew import with_group_size

# Keywords that set each flag. Negation is ignored: "no falls" still shows falls were discussed.
NOTE_TERMS = {
    "falls": ("fall", "falls", "fell", "fallen"),
    "confusion": ("confused", "confusion", "disoriented"),
    "not_coping": ("not coping", "unable to cope"),
    "carer_strain": ("carer strain", "carer stress", "carer exhausted"),
}


def get_neighbourhood_features(address: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``district`` and ``deprivation_decile`` for people in a known area.

    Decile 1 is the most deprived 10% of scored areas, with ties broken by area_id. The cumulative
    count runs over distinct scores, which decimal(4,1) limits to fewer than 20,000 values.
    """
    score = F.col("deprivation_score")
    n_areas = F.col("count")
    scored_window = Window.partitionBy(score.isNotNull())
    n_higher = F.sum(n_areas).over(scored_window.orderBy(score.desc())) - n_areas
    count_exprs = {"n_higher": n_higher, "n_scored": F.sum(n_areas).over(scored_window)}
    counts_by_score = (
        areas.groupBy(score).count().select(score, *alias_columns(count_exprs))
    )
    tie_rank = F.row_number().over(Window.partitionBy(score).orderBy("area_id"))
    n_preceding = F.col("n_higher") + F.col("place_in_tie") - 1
    decile = (integer_divide(10 * n_preceding, F.col("n_scored")) + 1).cast("int")
    return (
        address.join(areas.withColumn("place_in_tie", tie_rank), "area_id")
        .join(counts_by_score, "deprivation_score", "left")
        .select("person_id", "district", decile.alias("deprivation_decile"))
    )


def get_household_features(address: DataFrame) -> DataFrame:
    """Return ``household_size`` and ``lives_alone`` for people with a street line and postcode."""
    household_key = {
        "street": F.upper(trimmed(clean_street_line(F.col("address_line_1")))),
        "postcode": normalise_code("postcode"),
    }
    complete_addresses = address.select(
        "person_id", *alias_columns(household_key)
    ).dropna()
    return with_group_size(complete_addresses, list(household_key), "person_id").select(
        "person_id",
        F.col("group_size").alias("household_size"),
        (F.col("group_size") == 1).cast("int").alias("lives_alone"),
    )


def with_housing(cohort: DataFrame, address: DataFrame, areas: DataFrame) -> DataFrame:
    """Add neighbourhood and household features.

    Addresses have no history, so the current address is used for every scoring date.
    """
    enriched_cohort = cohort.join(
        get_neighbourhood_features(address, areas), "person_id", "left"
    )
    return enriched_cohort.join(get_household_features(address), "person_id", "left")


def with_note_flags(
    cohort: DataFrame,
    casenotes: DataFrame,
    terms: Mapping[str, Sequence[str]] = NOTE_TERMS,
) -> DataFrame:
    """Add one flag per keyword group, plus ``note_flags``, the number of flags set.

    A note applies only to scoring dates after its last edit, since its earlier text is unknown.
    Each note is searched once, and only its flags are shuffled.
    """
    flag_exprs = {
        flag: mentions_any(F.col("case_notes"), keywords)
        for flag, keywords in terms.items()
    }
    note_features = casenotes.select(
        "person_id",
        F.col("modified_at").cast("date").alias("_edited_on"),
        *alias_columns(flag_exprs)
    )
    is_available = F.col("_edited_on") < F.col("as_of")
    return (
        cohort.join(note_features, "person_id", "left")
        .withColumns(
            {flag: (is_available & F.col(flag)).eqNullSafe(True) for flag in terms}
        )
        .withColumn("note_flags", sum(F.col(flag).cast("int") for flag in terms))
        .drop("_edited_on")
    )


def get_protected_attributes(
    person: DataFrame, address: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return attributes for fairness checks: ``dob``, ``ethnicity``, ``sex`` and deprivation."""
    demographics = person.select(
        "person_id", "dob", "ethnicity", gender_code(F.col("gender")).alias("sex")
    )
    return demographics.join(
        get_neighbourhood_features(address, areas).drop("district"), "person_id", "left"
    )
