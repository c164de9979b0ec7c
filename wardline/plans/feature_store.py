"""Build and refresh the stored feature table, partitioned by scoring date."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import first_matching_rule
from wardline.operators.shaping import union_by_name
from wardline.risk import cohort
from wardline.risk.cohort import ROW_KEY, Outcome
from wardline.risk.features import build_feature_table
from wardline.session import run_concurrently
from wardline.sources.run_log import RunLog
from wardline.sources.scratch import materialize
from wardline.sources.stored import StoredTable
from wardline.sources.tables import RiskTables

_ADDED, _REMOVED = "added", "removed"
_OUTCOME_COLUMNS = {
    "data_end": "date",
    "kinds": "array<string>",
    "horizon_months": "int",
}


class FeatureStore:
    """Store for labelled ``features`` and the rows quarantined in ``implausible_ages``.

    The outcome definition is recorded so that labels from different definitions are never mixed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = StoredTable(spark, f"{path}/features", "as_of")
        self.implausible_ages = StoredTable(spark, f"{path}/implausible_ages", "as_of")
        self._outcomes = RunLog(spark, f"{path}/outcomes", _OUTCOME_COLUMNS)

    def outcome(self) -> Outcome | None:
        """Return the outcome definition of the last build or refresh, or None if there is none."""
        entry = self._outcomes.last_entry()
        if not entry:
            return None
        data_end = date.fromisoformat(entry["data_end"])
        return Outcome(data_end, tuple(entry["kinds"]), entry["horizon_months"])

    def read(self, scoring_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the feature table, optionally pruned to the partitions for ``scoring_dates``."""
        return self.table.read(scoring_dates)

    def build(
        self, tables: RiskTables, scoring_dates: Sequence[date], outcome: Outcome
    ) -> None:
        """Recompute and overwrite the partitions for ``scoring_dates``, leaving others intact."""
        self._check(outcome)
        features_df = build_feature_table(tables, scoring_dates, outcome)
        run_concurrently(
            self.spark,
            lambda: self.table.replace_partitions(features_df, scoring_dates),
            lambda: self._set_aside(tables.person, scoring_dates),
        )
        self._remember(outcome)

    def refresh(
        self, tables: RiskTables, scoring_dates: Sequence[date], outcome: Outcome
    ) -> DataFrame:
        """Insert missing rows, delete ineligible rows, update labels and return the changes.

        Stored features are never recomputed, because data recorded later must not alter them. Only
        changed partitions are rewritten, in a single commit, so a rerun is a no-op.
        """
        self._check(outcome)
        changes_df = materialize(self._changes(tables, scoring_dates, outcome))
        self._apply(changes_df, tables, outcome)
        self._remember(outcome)
        return changes_df

    def _check(self, outcome: Outcome) -> None:
        stored_outcome = self.outcome()
        if (
            stored_outcome
            and replace(stored_outcome, data_end=outcome.data_end) != outcome
        ):
            raise ValueError(
                f"the store's labels follow another definition: {stored_outcome}"
            )

    def _remember(self, outcome: Outcome) -> None:
        if outcome != self.outcome():
            self._outcomes.append(**asdict(outcome))

    def _apply(
        self, changes_df: DataFrame, tables: RiskTables, outcome: Outcome
    ) -> None:
        is_added = F.col("action") == _ADDED
        has_inserts_by_date = dict(
            changes_df.groupBy("as_of").agg(F.bool_or(is_added)).collect()
        )
        if not has_inserts_by_date:
            return
        stored_df = self.read(list(has_inserts_by_date))
        updates_df = changes_df.filter(~is_added).selectExpr(
            *ROW_KEY, "action", "label AS new_label"
        )
        retained_df = stored_df.join(updates_df, ROW_KEY, "left").filter(
            ~F.col("action").eqNullSafe(_REMOVED)
        )
        dfs = [
            retained_df.withColumn("label", F.coalesce("new_label", "label")).select(
                stored_df.columns
            )
        ]
        if insert_dates := [
            as_of for as_of, has_inserts in has_inserts_by_date.items() if has_inserts
        ]:
            features_df = build_feature_table(tables, insert_dates, outcome)
            dfs.append(features_df.join(changes_df.filter(is_added), ROW_KEY, "semi"))
        self._set_aside(tables.person, list(has_inserts_by_date))
        self.table.replace_partitions(union_by_name(dfs), has_inserts_by_date)

    def _changes(
        self, tables: RiskTables, scoring_dates: Sequence[date], outcome: Outcome
    ) -> DataFrame:
        cohort_df = cohort.build_plausible_cohort(tables.person, scoring_dates)
        stored_df = self.read(scoring_dates).select(
            *ROW_KEY, F.col("label").alias("old_label"), F.lit(True).alias("is_stored")
        )
        action = first_matching_rule(
            {
                _ADDED: F.isnull("is_stored"),
                _REMOVED: F.isnull("age"),
                "label_matured": F.isnull("old_label") & F.isnotnull("label"),
                "label_corrected": F.col("old_label") != F.col("label"),
            }
        )
        return (
            cohort.with_labels(cohort_df, tables.care_events, outcome)
            .join(stored_df, ROW_KEY, "full")
            .select(*ROW_KEY, action.alias("action"), "old_label", "label")
            .filter(F.isnotnull("action"))
        )

    def _set_aside(self, person_df: DataFrame, scoring_dates: Sequence[date]) -> None:
        cohort_df = cohort.build_cohort(person_df, scoring_dates)
        implausible_df = cohort_df.filter(F.col("age") > cohort.MAX_PLAUSIBLE_AGE)
        self.implausible_ages.replace_partitions(implausible_df, scoring_dates)
