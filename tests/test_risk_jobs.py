"""End-to-end tests for the risk pipeline: outputs, resuming after failure and idempotent reruns."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support.people import event
from tests.support.results import collect_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import table
from wardline.plans import release, scoring, training
from wardline.plans.stratification import Stratification, StratificationSettings
from wardline.queries.settings import (
    OUTCOME,
    PERIODS,
    RETRAINING_POLICY,
    SCORING_DATES,
    TODAY,
)
from wardline.risk import drift, evaluation
from wardline.risk.cohort import build_plausible_cohort
from wardline.risk.models import ModelData, RiskModel
from wardline.risk.retraining import RetrainingPolicy, recommend_retraining
from wardline.sources.tables import create_small_dataframe

SETTINGS = StratificationSettings(SCORING_DATES, PERIODS, RETRAINING_POLICY)


@pytest.fixture(scope="module")
def process(spark, council, tmp_path_factory):
    """Return a pipeline that was interrupted at the scoring stage and resumed to completion."""
    output_dir = str(tmp_path_factory.mktemp("stratification"))
    with stopped_at(scoring, "run_monthly_scoring"):
        Stratification(spark, council, output_dir, SETTINGS).run()
    pipeline = Stratification(spark, council, output_dir, SETTINGS)
    assert pipeline.run() == ["scoring"]
    return pipeline


def test_rerun_skips_completed_stages_and_rejects_changed_inputs(
    spark, council, awkward, process
):
    assert process.run() == []
    changed_settings = replace(SETTINGS, scoring_dates=SCORING_DATES[1:])
    with pytest.raises(ValueError, match="other settings"):
        Stratification(spark, council, process.output, changed_settings).run()
    with pytest.raises(ValueError, match="care_events"):
        Stratification(spark, awkward, process.output, SETTINGS).run()


def test_residents_are_scored_once_including_those_with_dob_from_linked_records(
    spark, process
):
    scored_ids = collect_sorted_rows(process.residents(), "person_id")
    ids_with_own_dob = collect_sorted_rows(
        build_plausible_cohort(process.tables.person, [TODAY]), "person_id"
    )
    assert len(scored_ids) == len(set(scored_ids))
    links_df = spark.read.parquet(f"{process.output}/merged/registrations")
    duplicate_ids = set(
        collect_sorted_rows(links_df.filter("person_id <> resident_id"), "person_id")
    )
    assert duplicate_ids & set(ids_with_own_dob) and not duplicate_ids & set(scored_ids)
    assert set(scored_ids) > set(ids_with_own_dob) - duplicate_ids


@pytest.mark.parametrize(
    "name",
    [
        "quality/impossible_values",
        "matching/links",
        "training/predictions",
        "training/flags",
        "training/fairness",
        "training/models/trees/fairness",
        "monitoring/drift_psi",
        "monitoring/backtest",
        "monitoring/fairness",
        "monitoring/recommendations",
    ],
)
def test_each_stage_writes_non_empty_output(spark, process, name):
    assert not spark.read.parquet(f"{process.output}/{name}").isEmpty()


def test_rescoring_overwrites_only_the_target_month(spark, process, tmp_path):
    model = training.get_recommended_model(spark, f"{process.output}/training")
    score_table = scoring.get_score_table(spark, str(tmp_path))
    features_df = process.store.read()
    address_df = process.tables.address
    areas_df = process.tables.areas

    def score_month(as_of):
        scoring.run_monthly_scoring(
            features_df, as_of, model, address_df, areas_df, str(tmp_path)
        )
        return score_table.folders(), collect_sorted_rows(score_table.read())

    score_month(SCORING_DATES[-2])
    (folders, rows), (new_folders, new_rows) = score_month(TODAY), score_month(TODAY)
    assert new_rows == rows
    assert [day for day in folders if new_folders[day] != folders[day]] == [str(TODAY)]
    worklist_dir = next(Path(tmp_path, "worklists", f"month={TODAY}").glob("list=*"))
    ranks = [row.list_rank for row in spark.read.parquet(str(worklist_dir)).collect()]
    assert ranks == [*range(1, len(ranks) + 1)]


def test_rejects_challenger_trained_on_test_period(spark, process, tmp_path):
    champion = RiskModel.load(spark, f"{process.output}/training/models/logistic")
    replace(champion, trained_to=date(2024, 1, 1)).save(spark, f"{tmp_path}/leaky")
    data = ModelData.of(process.store.read(), PERIODS)
    with pytest.raises(ValueError, match="test period"):
        training.run_challenge(champion, f"{tmp_path}/leaky", data, None, str(tmp_path))


def test_retraining_recommendations_list_all_reasons_per_month(spark):
    months = [date(2025, month, 1) for month in (1, 2, 3, 4)]
    psi_rows = [(months[1], 0.3), (months[1], 0.1), (months[3], 0.2)]
    recommendations_df = recommend_retraining(
        create_small_dataframe(spark, zip(months), "as_of date"),
        create_small_dataframe(spark, psi_rows, "as_of date, psi double"),
        create_small_dataframe(
            spark, [(date(2024, 3, 1), True)], "as_of date, alert boolean"
        ),
        OUTCOME,
        RetrainingPolicy(declared_changes=(months[2],)),
    )
    reasons = [
        reasons
        for _, reasons in collect_sorted_rows(recommendations_df, "as_of", "reasons")
    ]
    assert reasons == ["schedule", "drift", "drift; performance; change", ""]


def test_coding_drift_flags_month_of_change_and_ignores_low_volume_months(spark):
    codes_by_month = {1: "ab" * 100, 2: "ab" * 100, 3: "ac" * 100, 4: "d"}
    dated_codes = [
        (date(2024, month, 9), code)
        for month, codes in codes_by_month.items()
        for code in codes
    ]
    events = [
        event(n, 1, "gp_contact", day, code=code)
        for n, (day, code) in enumerate(dated_codes)
    ]
    drift_df = drift.compute_coding_drift(table(spark, "care_events", events))
    assert collect_sorted_rows(
        drift_df.filter("shifted"), "event_month", "n_new_codes"
    ) == [(date(2024, 3, 1), 1)]


def test_under_flagging_alert_requires_sufficient_sample_size(spark):
    groups = ["E1"] * 200 + ["E2"] * 100 + ["E3"] * 3
    people = [(n, date(1940, 1, 1), group, "F", 1) for n, group in enumerate(groups)]
    bands = [(n, TODAY, 1, "High" if n < 100 else "Low") for n in range(len(groups))]
    people_schema = "person_id bigint, dob date, ethnicity string, sex string, deprivation_decile int"
    alerts_df = evaluation.detect_under_flagging(
        create_small_dataframe(
            spark, bands, "person_id bigint, as_of date, label int, band string"
        ),
        create_small_dataframe(spark, people, people_schema),
    )
    assert collect_sorted_rows(
        alerts_df.filter("under_flagged"), "dimension", "segment"
    ) == [("ethnicity", "E2")]


def test_sign_off_requires_fair_calibrated_model(spark, process, tmp_path):
    """All labels are positive. The unfair model flags only the first of two groups."""
    model = RiskModel.load(spark, f"{process.output}/training/models/logistic")
    models = {"fair": model, "unfair": model, "raw": replace(model, curve=None)}
    people = [(n, date(1940, 1, 1), f"E{n // 100}", "F", 1) for n in range(200)]
    flags = [
        (
            name,
            n,
            TODAY,
            1,
            0.5,
            "High" if (n < 100 if name == "unfair" else n % 2) else "Low",
        )
        for name in models
        for n in range(200)
    ]
    flags_schema = "model string, person_id bigint, as_of date, label int, score double, band string"
    people_schema = "person_id bigint, dob date, ethnicity string, sex string, deprivation_decile int"
    saved_models = {name: (models[name], f"{tmp_path}/{name}") for name in models}
    registry_dir = str(tmp_path)
    input_dfs = create_small_dataframe(
        spark, flags, flags_schema
    ), create_small_dataframe(spark, people, people_schema)
    release.review_models(*input_dfs, saved_models, str(tmp_path))
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts")
    assert collect_sorted_rows(alerts_df, "model", "segment", "other_recall") == [
        ("unfair", "E1", 1)
    ]
    for name in ("unfair", "raw", "unreviewed"):
        with pytest.raises(ValueError, match="can't be signed off"):
            release.sign_off(spark, registry_dir, f"{tmp_path}/{name}", "The director")
    assert release.get_production_model(spark, registry_dir) is None
    release.sign_off(spark, registry_dir, f"{tmp_path}/fair", "The director")
    assert release.get_production_model(spark, registry_dir).endswith("/fair")
