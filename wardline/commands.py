"""Scheduler entry points: jobs that take paths and dates and write their results to storage."""

import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import residents
from wardline.operators.extract import KeySource
from wardline.operators.file_checks import judge_lines, verdicts
from wardline.plans import delta, delta_delivery, linking, release, training
from wardline.plans.feature_store import FeatureStore
from wardline.plans.full_extract import ExtractFile, run_full_extract
from wardline.plans.load import append_to_tables, rebuild_tables
from wardline.plans.monitoring import run_monitoring
from wardline.plans.receive import Receiver, read_delivery
from wardline.plans.receiver_copy import ReceiverCopy
from wardline.plans.scoring import run_monthly_scoring, get_score_table
from wardline.plans.stratification import Stratification, StratificationSettings
from wardline.queries.catalogue import all_queries
from wardline.queries.inputs import load_protected_attributes
from wardline.risk.cohort import (
    ROW_KEY,
    TRAIN,
    Outcome,
    SplitPeriods,
    generate_scoring_dates,
)
from wardline.risk.features import build_feature_table
from wardline.risk.learners import (
    MIN_NODE_SHARE,
    N_TREES,
    PENALTY,
    TREE_DEPTH,
    BoostedTrees,
    LogisticModel,
)
from wardline.risk.models import FitFunction, ModelData, RiskModel, cross_validate
from wardline.risk.retraining import RetrainingPolicy
from wardline.sources.run_log import DELIVERED
from wardline.sources.scratch import materialize
from wardline.sources.tables import RiskTables, SourceTables, read_table, read_tables
from wardline.streaming.deliveries import DeliveryStream
from wardline.streaming.events import EventCountStream, OutcomeStream
from wardline.streaming.extract import ExtractStream

_MAX_DISPLAY_ROWS = 50


def load(
    spark: SparkSession,
    tables: str,
    output: str,
    append_as: str | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Load the staged inserts in load_rows into the five source tables in the output folder."""
    staged = read_table(spark, tables, "load_rows")
    if append_as is None:
        _show_report(rebuild_tables(staged, output, loaded_at).counts)
    else:
        _show_report(append_to_tables(staged, output, append_as, loaded_at).counts)


def extract(
    spark: SparkSession,
    tables: str,
    output: str,
    prefix: str,
    period_date: date,
    key: KeySource = KeySource.UPN,
    tag: str = ExtractFile.tag,
    single_file: bool = False,
) -> None:
    """Profile, extract, validate and reconcile the data, then deliver the file if checks pass."""
    file = ExtractFile(prefix, period_date, tag, single_file)
    log_entry = run_full_extract(SourceTables.read(spark, tables), output, file, key)
    print(json.dumps(log_entry, default=str))
    if log_entry["status"] != DELIVERED:
        raise delta.DeliveryError(
            f"{file.name} is held back; see {output}/reports/{file.name}"
        )


def extract_delta(
    spark: SparkSession,
    tables: str,
    output: str,
    prefix: str,
    period_date: date,
    first_mark: int = 0,
    key: KeySource = KeySource.UPN,
    tag: str = ExtractFile.tag,
    single_file: bool = False,
) -> None:
    """Deliver the upserts and deletes recorded in the change log since the last successful run."""
    sources = SourceTables.read(spark, tables)
    change_log = read_table(spark, tables, "change_log")
    file = ExtractFile(prefix, period_date, tag, single_file)
    log_entry = delta.run_scheduled_delta(
        sources, change_log, output, file, first_mark, key=key
    )
    print(json.dumps(log_entry, default=str))


def deliver_delta(
    spark: SparkSession,
    tables: str,
    output: str,
    prefix: str,
    period_date: date,
    method: str,
    key: KeySource = KeySource.UPN,
    first_mark: int = 0,
    first_watermark: datetime = datetime(1970, 1, 1),
    read_at: datetime | None = None,
    lookback_days: int = 3,
    tag: str = ExtractFile.tag,
    single_file: bool = False,
) -> None:
    """Build, validate and deliver a delta file and its deletes using the given CDC method."""
    period_end = datetime.combine(period_date + timedelta(days=1), time())
    method_factories = {
        "change_tracking": lambda: delta_delivery.ChangeTracking(
            read_table(spark, tables, "change_log"), first_mark
        ),
        "row_version": lambda: delta_delivery.RowVersion(first_mark),
        "lookback": lambda: delta_delivery.Lookback(
            first_watermark, timedelta(days=lookback_days), read_at or period_end
        ),
        "snapshot": delta_delivery.Snapshot,
    }
    sources = SourceTables.read(spark, tables)
    file = ExtractFile(prefix, period_date, tag, single_file)
    log_entry = delta_delivery.DeltaDelivery(
        sources, output, method_factories[method](), key
    ).run(file)
    print(json.dumps(log_entry, default=str))
    if log_entry["status"] != DELIVERED:
        raise delta.DeliveryError(
            f"{file.name} is held back; see {log_entry['folder']}"
        )


def merge_changes(
    spark: SparkSession, tables: str, output: str, key: KeySource = KeySource.UPN
) -> None:
    """Store the extract as a table, or merge the change log's upserts and deletes into it."""
    sources = SourceTables.read(spark, tables)
    change_log = read_table(spark, tables, "change_log")
    delta.StoredExtract(spark, output, key).catch_up(sources, change_log)


def changes_by_version(
    spark: SparkSession,
    tables: str,
    output: str,
    first_mark: int = 0,
    key: KeySource = KeySource.UPN,
) -> None:
    """Write the people whose rows have new versions, for a source without a change log."""
    delta.run_row_version(SourceTables.read(spark, tables), output, first_mark, key)


def changes_by_time(
    spark: SparkSession,
    tables: str,
    output: str,
    first_watermark: datetime,
    read_at: datetime,
    lookback_days: int = 3,
    key: KeySource = KeySource.UPN,
) -> None:
    """Write the people whose rows were recently modified, for a source without row versions."""
    sources = SourceTables.read(spark, tables)
    lookback = timedelta(days=lookback_days)
    delta.run_lookback(sources, output, first_watermark, lookback, read_at, key)


def changes_by_snapshot(
    spark: SparkSession, tables: str, output: str, key: KeySource = KeySource.UPN
) -> None:
    """Write the UPNs that changed since the last snapshot, for a source without change tracking."""
    delta.run_snapshot_diff(SourceTables.read(spark, tables), output, key)


def receive(
    spark: SparkSession,
    file: str,
    output: str,
    file_id: int,
    period_date: date,
    sent_at: datetime,
) -> None:
    """Validate a delivered file, upsert its valid lines and quarantine the invalid ones."""
    lines = read_delivery(spark, file, file_id, period_date, sent_at)
    Receiver(spark, output).load(materialize(judge_lines(lines)))
    _show_report(verdicts(lines))


def receive_full(
    spark: SparkSession,
    file: str,
    output: str,
    period_date: date,
    key: KeySource = KeySource.UPN,
) -> None:
    """Load a sender's full extract into the replica that later deltas are applied to."""
    ReceiverCopy(spark, output).load(delta_delivery.Sending(file, period_date, key))


def receive_delta(spark: SparkSession, sending: str, output: str) -> None:
    """Apply a delivered delta's upserts and deletes to the replica of the sender's extract."""
    ReceiverCopy(spark, output).load(delta_delivery.Sending.read(spark, sending))


def match(spark: SparkSession, tables: str, output: str) -> None:
    """Link agency records to people, and write one record per resident."""
    records, person, address = read_tables(
        spark, tables, "agency_records", "person", "address"
    )
    linking.write_residents(records, person, address, output)


def merge_residents(spark: SparkSession, tables: str, output: str) -> None:
    """Merge duplicate registrations, with their addresses, notes and events, into new tables."""
    records, person, address = read_tables(
        spark, tables, "agency_records", "person", "address"
    )
    linked_residents = linking.write_residents(
        records, person, address, f"{output}/matching"
    )
    child_tables = read_tables(spark, tables, "address", "casenotes", "care_events")
    linking.write_merged(
        residents.fill_missing_dobs(person, linked_residents),
        *child_tables,
        f"{output}/merged",
    )


def features(
    spark: SparkSession,
    tables: str,
    store: str,
    first_date: date,
    last_date: date,
    data_end: date,
    every_months: int = 6,
    event_kinds: Sequence[str] = Outcome.kinds,
    horizon_months: int = Outcome.horizon_months,
    refresh: bool = False,
) -> None:
    """Build or refresh the feature store for a range of scoring dates."""
    feature_store = FeatureStore(spark, store)
    update = feature_store.refresh if refresh else feature_store.build
    update(
        RiskTables.read(spark, tables),
        generate_scoring_dates(first_date, last_date, every_months),
        Outcome(data_end, tuple(event_kinds), horizon_months),
    )


def tune(
    spark: SparkSession,
    store: str,
    validation_from: date,
    penalties: Sequence[float] = (0.001, PENALTY, 0.1),
    depths: Sequence[int] = (2, TREE_DEPTH, 4),
    n_trees: int = N_TREES,
    min_node_shares: Sequence[float] = (MIN_NODE_SHARE,),
) -> None:
    """Cross-validate penalties, tree depths and node sizes within the training period."""
    data = _load_model_data(spark, store, validation_from, test_from=validation_from)
    logistic_candidates = {
        f"logistic, penalty {p}": partial(LogisticModel.fit, penalty=p)
        for p in penalties
    }
    fit_trees = partial(BoostedTrees.fit, n_trees=n_trees)
    tree_candidates = {
        f"trees, depth {depth}, node share {share}": partial(
            fit_trees, depth=depth, min_node_share=share
        )
        for depth in depths
        for share in min_node_shares
    }
    _show_report(
        cross_validate(data.inputs(TRAIN), logistic_candidates, tree_candidates)
    )


def train(
    spark: SparkSession,
    tables: str,
    store: str,
    output: str,
    validation_from: date,
    test_from: date,
    penalty: float = PENALTY,
    depth: int = TREE_DEPTH,
    n_trees: int = N_TREES,
    min_node_share: float = MIN_NODE_SHARE,
) -> None:
    """Fit, calibrate and evaluate both models, and print the path of the recommended one."""
    report = training.run_training(
        _load_model_data(spark, store, validation_from, test_from),
        load_protected_attributes(spark, tables),
        output,
        baseline=partial(LogisticModel.fit, penalty=penalty),
        primary=_make_boosting_fit(depth, n_trees, min_node_share),
    )
    _show_report(report)
    print(training.get_recommended_model(spark, output))


def challenge(
    spark: SparkSession,
    tables: str,
    store: str,
    model: str,
    output: str,
    trained_to: date,
    test_from: date,
    depth: int = TREE_DEPTH,
    n_trees: int = N_TREES,
    min_node_share: float = MIN_NODE_SHARE,
) -> None:
    """Train a challenger on newer data, check its fairness and compare it with the champion."""
    data = _load_model_data(
        spark, store, validation_from=test_from, test_from=test_from
    )
    champion = RiskModel.load(spark, _resolve_model_path(spark, model))
    challenger_path = f"{output}/challenger"
    training.train_version(
        data,
        trained_to,
        challenger_path,
        _make_boosting_fit(depth, n_trees, min_node_share),
    )
    _show_report(
        training.run_challenge(
            champion,
            challenger_path,
            data,
            load_protected_attributes(spark, tables),
            output,
        )
    )
    _show_report(
        release.read_review(spark, challenger_path)
        .select("model", "calibrated", "status")
        .distinct()
    )


def sign_off(spark: SparkSession, model: str, registry: str, signed_by: str) -> None:
    """Promote a model that passed its release review to production, and record the approver."""
    release.sign_off(spark, registry, model, signed_by)


def score(
    spark: SparkSession,
    tables: str,
    model: str,
    output: str,
    as_of: date,
    allow_uncalibrated: bool = False,
) -> None:
    """Score one month with a saved model, and write its risk bands, reasons and team worklists."""
    inputs = RiskTables.read(spark, tables)
    model_path = _resolve_model_path(spark, model)
    feature_table = build_feature_table(inputs, [as_of], Outcome(data_end=as_of))
    run_monthly_scoring(
        feature_table,
        as_of,
        model_path,
        inputs.address,
        inputs.areas,
        output,
        allow_uncalibrated,
    )


def monitor(
    spark: SparkSession,
    tables: str,
    store: str,
    output: str,
    validation_from: date,
    scores: str | None = None,
    declared_changes: Sequence[date] = (),
) -> None:
    """Write the drift, back-test and fairness tables, and recommend whether to retrain."""
    feature_store = FeatureStore(spark, store)
    if scores is None:
        production_scores = read_table(spark, tables, "risk_scores")
    else:
        production_scores = (
            get_score_table(spark, scores).read().selectExpr(*ROW_KEY, "p AS score")
        )
    recommendations = run_monitoring(
        feature_store.read(),
        production_scores,
        read_table(spark, tables, "care_events"),
        load_protected_attributes(spark, tables),
        SplitPeriods(validation_from, validation_from, feature_store.outcome()),
        RetrainingPolicy(declared_changes=tuple(declared_changes)),
        output,
    )
    _show_report(recommendations.orderBy("as_of", ascending=False))


def stratify(
    spark: SparkSession,
    tables: str,
    output: str,
    first_date: date,
    last_date: date,
    validation_from: date,
    test_from: date,
    data_end: date,
    every_months: int = 6,
    declared_changes: Sequence[date] = (),
    allow_uncalibrated: bool = False,
) -> None:
    """Run the risk stratification pipeline end to end, or resume an incomplete run."""
    settings = StratificationSettings(
        generate_scoring_dates(first_date, last_date, every_months),
        SplitPeriods(validation_from, test_from, Outcome(data_end)),
        RetrainingPolicy(declared_changes=tuple(declared_changes)),
        allow_uncalibrated,
    )
    print("stages run:", *Stratification(spark, tables, output, settings).run())


def stream_extract(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    key: KeySource = KeySource.UPN,
    interval: str | None = None,
) -> None:
    """Incrementally update a delta extract from the change feed."""
    ExtractStream(spark, landing, output, tables, key).start(
        interval
    ).awaitTermination()


def stream_deliveries(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Validate and upsert the lines of extract files as they arrive."""
    DeliveryStream(spark, landing, output).start(interval).awaitTermination()


def stream_event_counts(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> None:
    """Incrementally update monthly event counts per resident from the care feeds."""
    EventCountStream(spark, landing, output).start(interval).awaitTermination()


def stream_outcomes(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Join incoming adverse events to the scores whose prediction window covers them."""
    job = OutcomeStream(spark, landing, output, tables, Outcome(data_end=date.max))
    job.start(interval).awaitTermination()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a predefined query, and write its result to a new folder or show its first rows."""
    result = all_queries()[name](spark, tables)
    if output is None:
        _show_report(result)
    else:
        result.write.parquet(output)


def _load_model_data(
    spark: SparkSession, store: str, validation_from: date, test_from: date
) -> ModelData:
    feature_store = FeatureStore(spark, store)
    return ModelData.of(
        feature_store.read(),
        SplitPeriods(validation_from, test_from, feature_store.outcome()),
    )


def _make_boosting_fit(depth: int, n_trees: int, min_node_share: float) -> FitFunction:
    return partial(
        BoostedTrees.fit, depth=depth, n_trees=n_trees, min_node_share=min_node_share
    )


def _resolve_model_path(spark: SparkSession, model: str) -> str:
    return release.get_production_model(spark, model) or model


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=False)


COMMANDS = (
    load,
    extract,
    extract_delta,
    deliver_delta,
    merge_changes,
    changes_by_version,
    changes_by_time,
    changes_by_snapshot,
    receive,
    receive_full,
    receive_delta,
    match,
    merge_residents,
    features,
    tune,
    train,
    challenge,
    sign_off,
    score,
    monitor,
    stratify,
    stream_extract,
    stream_deliveries,
    stream_event_counts,
    stream_outcomes,
    query,
)
