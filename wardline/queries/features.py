"""Queries for the cohort, labels and point-in-time features, per resident and scoring date."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import timestamp_literal
from wardline.plans.feature_store import FeatureStore
from wardline.queries.inputs import build_labelled_rows, build_model_data
from wardline.queries.settings import OUTCOME, PERIODS, SCORING_DATES
from wardline.risk import circumstances, clinical
from wardline.risk.cohort import ROW_KEY, age_band, build_cohort, with_labels
from wardline.risk.features import MODEL_INPUTS
from wardline.risk.point_in_time import AggregateFeatureSpec, with_aggregate_features
from wardline.sources import files
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import RiskTables, read_table, read_tables

LAST_STORE_BUILD = date(2025, 7, 1)


def risk_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residents aged 65 or over at each scoring date."""
    return build_cohort(read_table(spark, folder, "person"), SCORING_DATES)


def outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label whether an emergency admission, a fall or a care escalation followed within a year."""
    return with_labels(*_load_cohort_and_events(spark, folder), OUTCOME)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign feature rows to temporal splits so that no outcome window overlaps a later split."""
    return build_labelled_rows(spark, folder).select(
        *ROW_KEY, "label", PERIODS.split().alias("split")
    )


def point_in_time_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest frailty assessment available as of each scoring date."""
    return clinical.with_assessment(
        *_load_cohort_and_events(spark, folder), SCORING_DATES
    )


def feat_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count recent emergency admissions, emergency department visits, falls, alarms and bed days."""
    return _aggregate_cohort_events(spark, folder, clinical.hospital_use_spec())


def feat_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Count long-term conditions and flag multimorbidity."""
    return _aggregate_cohort_events(spark, folder, clinical.conditions())


def feat_polypharmacy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the past year's medicine count, polypharmacy flags and anticholinergic burden."""
    return _aggregate_cohort_events(spark, folder, clinical.medicines_spec()).select(
        *ROW_KEY,
        "n_medicines",
        "polypharmacy_5",
        "polypharmacy_10",
        "anticholinergic_burden",
    )


def feat_contact_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the past year's GP contact count and its trend."""
    return _aggregate_cohort_events(spark, folder, clinical.gp_contacts_spec())


def feat_frailty_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative-deficit frailty index and its category."""
    return _aggregate_cohort_events(spark, folder, clinical.frailty_index())


def feat_care_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Return current weekly care hours and their increases over the past year."""
    return clinical.with_care_hours(
        *_load_cohort_and_events(spark, folder), SCORING_DATES
    )


def feat_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return age band, district, deprivation decile and household features."""
    age_bands = risk_cohort(spark, folder).select(
        *ROW_KEY, age_band(F.col("age")).alias("age_band")
    )
    return circumstances.with_housing(
        age_bands, *read_tables(spark, folder, "address", "areas")
    )


def feat_note_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag case notes that mention falls, confusion, not coping or carer strain."""
    cohort = risk_cohort(spark, folder).select(ROW_KEY)
    return circumstances.with_note_flags(cohort, read_table(spark, folder, "casenotes"))


def feat_missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return model inputs with missing values flagged and imputed from saved training means."""
    data = build_model_data(spark, folder)
    files.write_json(
        spark,
        f"{new_scratch_path(spark, 'model')}/replacements.json",
        data.replacements,
    )
    return data.inputs().select(*ROW_KEY, *MODEL_INPUTS)


def feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature store and read back its features and labels."""
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.build(RiskTables.read(spark, folder), SCORING_DATES, OUTCOME)
    return store.read()


def feature_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature store as of ``LAST_STORE_BUILD``, refresh it and return the changes."""
    tables = RiskTables.read(spark, folder)
    events_at_last_build = tables.care_events.filter(
        F.col("recorded_at") < timestamp_literal(LAST_STORE_BUILD)
    )
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.build(
        tables._replace(care_events=events_at_last_build),
        [
            scoring_date
            for scoring_date in SCORING_DATES
            if scoring_date <= LAST_STORE_BUILD
        ],
        replace(OUTCOME, data_end=LAST_STORE_BUILD),
    )
    return store.refresh(tables, SCORING_DATES, OUTCOME)


def _load_cohort_and_events(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return risk_cohort(spark, folder).select(ROW_KEY), read_table(
        spark, folder, "care_events"
    )


def _aggregate_cohort_events(
    spark: SparkSession, folder: str, tally: AggregateFeatureSpec
) -> DataFrame:
    return with_aggregate_features(
        *_load_cohort_and_events(spark, folder), SCORING_DATES, tally
    )
