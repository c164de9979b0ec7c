"""Resumable end-to-end risk stratification pipeline.

Each stage reads upstream outputs, writes to its own directory and then records its completion.
Rerunning with the same output directory skips completed stages, provided the settings and input
files are unchanged. Duplicate registrations are merged before features are built, so each resident
is scored once, on their full history.

Scoring uses the recommended model but does not promote it to production.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import matching, residents
from wardline.plans import linking, scoring, training
from wardline.plans.feature_store import FeatureStore
from wardline.plans.monitoring import run_monitoring
from wardline.risk import exploration
from wardline.risk.circumstances import get_protected_attributes
from wardline.risk.cohort import ROW_KEY, SplitPeriods
from wardline.risk.models import ModelData
from wardline.risk.retraining import RetrainingPolicy
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.run_log import RunLog
from wardline.sources.tables import RiskTables, read_table, table_path

_INPUT_TABLES = (*RiskTables._fields, "agency_records", "risk_scores")


@dataclass(frozen=True)
class StratificationSettings:
    """Pipeline settings. Features are built for all scoring dates; only the latest is scored."""

    scoring_dates: tuple[date, ...]
    periods: SplitPeriods
    policy: RetrainingPolicy = RetrainingPolicy()
    allow_uncalibrated: bool = False


class Stratification:
    """A pipeline run that reads the source tables and writes one output subdirectory per stage."""

    def __init__(
        self,
        spark: SparkSession,
        source_folder: str,
        output: str,
        settings: StratificationSettings,
    ):
        self.spark = spark
        self.source_folder = source_folder
        self.output = output
        self.settings = settings
        self.tables = RiskTables.read(spark, source_folder)
        self.store = FeatureStore(spark, f"{output}/feature_store")
        self.progress = RunLog(spark, f"{output}/progress", {"stage": "string"})

    def run(self) -> list[str]:
        """Run the pending stages and return their names."""
        paths = {name: table_path(self.source_folder, name) for name in _INPUT_TABLES}
        fingerprints = {
            name: files.get_file_fingerprint(self.spark, path)
            for name, path in paths.items()
        }
        settings = asdict(self.settings)
        # Exclude this flag so a run that failed on an uncalibrated model can resume with it set.
        del settings["allow_uncalibrated"]
        files.record_or_verify_settings(
            self.spark, self.output, **settings, **fingerprints
        )
        completed = {stage for (stage,) in self.progress.read().collect()}

        def run_stage(name: str, stage: Callable[[], None]) -> str:
            stage()
            self.progress.append(stage=name)
            return name

        executed = []
        for stages in self._waves():
            pending = [
                partial(run_stage, name, stage)
                for name, stage in stages.items()
                if name not in completed
            ]
            executed += run_concurrently(self.spark, *pending)
        return executed

    @cached_property
    def merged(self) -> RiskTables:
        """The tables with one id per resident, available after the merging stage."""
        names = [
            name for name in RiskTables._fields if name in linking.MergedTables._fields
        ]
        tables = {
            name: read_table(self.spark, f"{self.output}/merged", name)
            for name in names
        }
        return self.tables._replace(**tables)

    def residents(self) -> DataFrame:
        """Return a completed run's scored residents with their team and worklist rank, if any."""
        reader = self.spark.read.schema(
            "person_id bigint, as_of date, team string, list_rank int"
        )
        worklists_df = reader.parquet(
            f"{self.output}/scoring/worklists", recursiveFileLookup=True
        )
        scores_df = scoring.get_score_table(self.spark, f"{self.output}/scoring").read()
        agency_counts_df = self._residents().select("person_id", "n_agencies")
        return (
            scores_df.join(agency_counts_df, "person_id")
            .join(worklists_df, ROW_KEY, "left")
            .select(*scores_df.columns, "n_agencies", "team", "list_rank")
        )

    def _waves(self) -> list[dict[str, Callable[[], None]]]:
        """Return stage groups in dependency order. Stages within a group run concurrently."""
        return [
            {"quality": self._check_quality, "matching": self._match},
            {"merging": self._merge},
            {"features": self._build_features},
            {"training": self._train, "monitoring": self._monitor},
            {"scoring": self._score},
        ]

    def _check_quality(self) -> None:
        person_df = self.tables.person
        events_df = self.tables.care_events
        data_end = self.settings.periods.outcome.data_end
        reports = {
            "impossible_values": exploration.find_rule_violations(
                person_df, events_df, data_end
            ),
            "duplicate_persons": matching.find_duplicate_persons(person_df),
            "feed_coverage": exploration.estimate_feed_coverage(events_df),
            "arrival_lags": exploration.compute_arrival_lags(events_df),
        }
        writes = [
            partial(files.write_table, df, f"{self.output}/quality/{name}")
            for name, df in reports.items()
        ]
        run_concurrently(self.spark, *writes)

    def _match(self) -> None:
        records_df = read_table(self.spark, self.source_folder, "agency_records")
        linking.write_residents(
            records_df,
            self.tables.person,
            self.tables.address,
            f"{self.output}/matching",
        )

    def _merge(self) -> None:
        detail_dfs = (
            self.tables.address,
            self.tables.casenotes,
            self.tables.care_events,
        )
        linking.write_merged(
            self._completed_person, *detail_dfs, f"{self.output}/merged"
        )

    def _build_features(self) -> None:
        self.store.build(
            self.merged, self.settings.scoring_dates, self.settings.periods.outcome
        )

    def _train(self) -> None:
        if not files.exists(self.spark, f"{self.output}/training"):
            model_data = ModelData.of(self.store.read(), self.settings.periods)
            merged = self.merged
            attributes_df = get_protected_attributes(
                merged.person, merged.address, merged.areas
            )
            training.run_training(model_data, attributes_df, f"{self.output}/training")

    def _score(self) -> None:
        as_of = max(self.settings.scoring_dates)
        scoring.run_monthly_scoring(
            self.store.read([as_of]),
            as_of,
            training.get_recommended_model(self.spark, f"{self.output}/training"),
            self.merged.address,
            self.merged.areas,
            f"{self.output}/scoring",
            self.settings.allow_uncalibrated,
        )

    def _monitor(self) -> None:
        """Evaluate production scores against the unmerged tables, as they are per registration."""
        run_monitoring(
            self.store.read(),
            read_table(self.spark, self.source_folder, "risk_scores"),
            self.tables.care_events,
            get_protected_attributes(
                self._completed_person, self.tables.address, self.tables.areas
            ),
            self.settings.periods,
            self.settings.policy,
            f"{self.output}/monitoring",
        )

    def _residents(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/matching/residents")

    @cached_property
    def _completed_person(self) -> DataFrame:
        return residents.fill_missing_dobs(self.tables.person, self._residents())
