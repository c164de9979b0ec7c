"""Test model queries against reference fits and, for data with signal, held-out outcomes."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.results import run_sql
from wardline.queries import features_sql, models, monitoring_sql, scores
from wardline.risk.features import MODEL_INPUTS
from wardline.risk.reasons import FEATURE_DESCRIPTIONS

INPUTS = list(MODEL_INPUTS)
MIN_LIFT = 1.5

needs_signal = pytest.mark.parametrize("tables", ["council"], indirect=True)

QUERIES = (
    models.risk_stratification_run,
    models.cross_validate_models,
    models.model_release_check,
    models.monthly_scoring,
    models.model_training_run,
    models.challenger_review,
    models.global_importance,
    models.tree_reasons,
    models.boosted_tree_scores,
    models.priority_shortlist,
    models.logistic_odds_ratios,
    models.logistic_scores,
    models.logistic_reasons,
    scores.calibrate_platt,
    scores.calibrate_isotonic,
)


@cache
def run_all(spark, tables):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, tables).toPandas(), QUERIES),
            )
        )


@pytest.fixture(params=["council", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def results(spark, tables):
    return run_all(spark, tables)


@pytest.fixture
def rows(tables):
    sql = f"""
        SELECT * FROM ({features_sql.MODEL_INPUTS})
        JOIN ({features_sql.TEMPORAL_SPLIT}) USING (person_id, as_of)
        ORDER BY person_id, as_of
    """
    return run_sql(tables, sql).df().set_index("person_id")


@pytest.fixture
def prevalence(rows):
    return rows.groupby("split").label.mean()


@pytest.fixture
def baseline(rows):
    """Return the reference logistic model's weights and per-row feature contributions."""
    is_training = rows.split == "train"
    train_features = rows.loc[is_training, INPUTS]
    standardised = (
        rows[INPUTS] - train_features.mean()
    ) / train_features.std().replace(0, np.inf)
    labels = rows.label[is_training].to_numpy(float)
    weights = brute_force.logistic_fit(
        standardised[is_training].to_numpy(), labels, penalty=0.005
    )
    return weights, standardised * weights[:-1]


def test_odds_ratios(results, baseline):
    ratios = dict(results[models.logistic_odds_ratios].values)
    expected = dict(zip([*INPUTS, "intercept"], np.exp(baseline[0])))
    assert ratios == pytest.approx(expected, rel=1e-5)


def test_logistic_scores(results, rows, baseline):
    weights, contributions = baseline
    margins = (
        contributions[rows.split.isin(["validation", "test"])].sum(axis=1) + weights[-1]
    )
    scored = results[models.logistic_scores].sort_values(["person_id", "as_of"])
    assert np.allclose(scored.p, brute_force.sigmoid(margins), rtol=0, atol=1e-6)


def test_logistic_reasons_and_importance(results, rows, baseline):
    contributions = baseline[1][rows.as_of == "2026-01-01"]
    reasons = results[models.logistic_reasons].sort_values(["person_id", "reason_rank"])
    expected_by_rank = -np.sort(-contributions.to_numpy())[:, :3].ravel()
    expected_by_feature = [
        contributions.at[row.person_id, row.feature] for row in reasons.itertuples()
    ]
    assert np.allclose(reasons.contribution, expected_by_rank, atol=1e-4)
    assert np.allclose(reasons.contribution, expected_by_feature, atol=1e-4)
    ranked = results[models.global_importance].query("model == 'logistic'")
    importance = dict(zip(ranked.feature, ranked.importance))
    assert importance == pytest.approx(dict(contributions.abs().mean()), abs=1e-4)
    assert set(ranked.n_persons) == {len(contributions)}


@needs_signal
def test_boosted_trees_outperform_random_baseline_on_test_split(
    results, rows, prevalence
):
    scored = results[models.boosted_tree_scores]
    test_scores = scored.query("split == 'test'")
    assert len(scored) == rows.split.isin(["validation", "test"]).sum()
    assert (
        brute_force.pr_auc(test_scores.p, test_scores.label)
        >= MIN_LIFT * prevalence["test"]
    )


def test_tree_reasons_and_importance(results):
    reasons = results[models.tree_reasons].sort_values(
        ["person_id", "contribution", "feature"], ascending=[True, False, True]
    )
    by_person = reasons.groupby("person_id")
    assert list(reasons.reason_rank) == [*range(1, len(INPUTS) + 1)] * by_person.ngroups
    log_odds = by_person.base_value.first() + by_person.contribution.sum()
    assert np.allclose(
        brute_force.sigmoid(log_odds), by_person.p.first(), rtol=0, atol=1e-9
    )
    ranked = results[models.global_importance].query("model == 'trees'")
    mean_abs_contributions = reasons.contribution.abs().groupby(reasons.feature).mean()
    assert dict(zip(ranked.feature, ranked.importance)) == pytest.approx(
        dict(mean_abs_contributions)
    )
    assert ranked.sort_values("importance_rank").importance.is_monotonic_decreasing


@needs_signal
def test_cross_validation(results, rows, prevalence):
    trials = results[models.cross_validate_models]
    train_rows = rows.query("split == 'train'")
    folds = train_rows.label.groupby(train_rows.index % 3).agg(["size", "sum"])
    assert len(trials) == 12
    assert np.array_equal(trials[["n_rows", "n_positive"]], folds.loc[trials.fold])
    selected_trials = trials[trials.chosen]
    assert (len(selected_trials), selected_trials.candidate.nunique()) == (3, 1)
    assert selected_trials.pr_auc.mean() >= MIN_LIFT * prevalence["train"]


@needs_signal
def test_training_run(results, rows, prevalence):
    report = results[models.model_training_run].set_index("model")
    split_sizes = rows.split.value_counts()
    for split in ("train", "validation", "test"):
        assert set(report[f"n_{split}"]) == {split_sizes[split]}
    assert (report.test_pr_auc >= MIN_LIFT * prevalence["test"]).all()
    assert (report.test_brier <= 1.1 * prevalence["test"]).all()
    gain = report.validation_pr_auc["trees"] - report.validation_pr_auc["logistic"]
    assert dict(report.recommended) == {"logistic": gain <= 0.01, "trees": gain > 0.01}

    test_scores = results[models.logistic_scores].query("split == 'test'")
    flagged_labels = test_scores.nlargest(-(-len(test_scores) // 20), "p").label
    assert report.loc[
        "logistic", ["test_pr_auc", "test_precision"]
    ].tolist() == pytest.approx(
        [brute_force.pr_auc(test_scores.p, test_scores.label), flagged_labels.mean()],
        abs=1e-5,
    )


@needs_signal
def test_challenger_review(results, rows, prevalence):
    challenger, champion = (
        results[models.challenger_review].sort_values("model").itertuples()
    )
    for model in (champion, challenger):
        assert model.n_train == (rows.as_of <= str(model.trained_to)).sum()
        assert model.test_pr_auc >= MIN_LIFT * prevalence["test"]
    is_better = challenger.test_pr_auc > champion.test_pr_auc
    assert champion.status == "in_service"
    assert challenger.status == ("awaiting_sign_off" if is_better else "rejected")


def test_release_check_metrics_are_consistent(results, rows):
    report = results[models.model_release_check]
    test_rows = rows.query("split == 'test'")
    assert set(report.model) == {"logistic", "trees", "challenger"}
    for _, subgroups in report.groupby(["model", "dimension"]):
        totals = subgroups[["n_rows", "n_positive", "n_flagged"]].sum().tolist()
        assert totals == [
            len(test_rows),
            test_rows.label.sum(),
            -(-len(test_rows) // 20),
        ]
        true_positives = (subgroups.flag_recall * subgroups.n_positive).fillna(0)
        other_recall = (true_positives.sum() - true_positives) / (
            subgroups.n_positive.sum() - subgroups.n_positive
        )
        assert np.allclose(subgroups.other_recall, other_recall, equal_nan=True)
    for _, metrics in report.groupby("model"):
        is_held = metrics.under_flagged.any() or not metrics.calibrated.all()
        assert set(metrics.status) == {"held" if is_held else "awaiting_sign_off"}


@needs_signal
def test_released_models_are_calibrated(results, prevalence):
    by_sex = results[models.model_release_check].query("dimension == 'sex'")
    for _, metrics in by_sex.groupby("model"):
        assert metrics.calibrated.all()
        assert (
            0.5
            <= np.average(metrics.mean_p, weights=metrics.n_rows) / prevalence["test"]
            <= 2
        )
        assert (
            metrics.flag_recall * metrics.n_positive
        ).sum() >= 0.075 * metrics.n_positive.sum()


@needs_signal
def test_monthly_scoring(results, rows, prevalence):
    months = results[models.monthly_scoring].sort_values("risk_rank").groupby("as_of")
    assert (
        months.ngroups == 2
        and months.size().iloc[-1] == (rows.as_of == "2026-01-01").sum()
    )
    for _, month in months:
        assert list(month.risk_rank) == [*range(1, len(month) + 1)]
        assert month.p.is_monotonic_decreasing
        assert (month.band == "High").sum() == -(-len(month) // 20)
        assert 0.5 <= month.p.mean() / prevalence["validation"] <= 2
        assert (
            month.query("band == 'High'").p.mean()
            >= 2 * month.query("band == 'Low'").p.mean()
        )
        assert all(
            len(names) == len(set(names) & set(INPUTS)) <= 3 for names in month.reasons
        )


@needs_signal
def test_end_to_end_run_is_consistent_with_monthly_scoring(results):
    """Allow small differences: matching adds people whose birth date only other agencies hold."""
    residents = results[models.risk_stratification_run]
    joined = residents.merge(results[models.monthly_scoring], on=["person_id", "as_of"])
    assert residents.person_id.is_unique and residents.list_rank.notna().any()
    assert len(joined) > 0.9 * len(residents) and joined.p_x.corr(joined.p_y) > 0.95


def test_shortlist(results, rows, baseline):
    contributions = baseline[1][rows.as_of == "2026-01-01"]
    shortlist = results[models.priority_shortlist].sort_values("risk_rank")
    margins = contributions.sum(axis=1)
    assert np.allclose(margins[shortlist.person_id], margins.nlargest(200), atol=1e-4)
    top_features = contributions.loc[shortlist.person_id].idxmax(axis=1)
    assert list(shortlist.main_reason) == [
        FEATURE_DESCRIPTIONS[name] for name in top_features
    ]
    assert list(FEATURE_DESCRIPTIONS) == INPUTS


def test_recalibration(results, tables):
    sql = f"FROM ({monitoring_sql.LABELLED_SCORES}) WHERE as_of < DATE '2024-01-01'"
    calibration_set = run_sql(tables, sql).df()
    slope, intercept = brute_force.logistic_fit(
        calibration_set.score.to_numpy(), calibration_set.label.to_numpy()
    )
    platt = results[scores.calibrate_platt]
    assert np.allclose(
        platt.p, brute_force.sigmoid(slope * platt.score + intercept), rtol=1e-6
    )
    isotonic = results[scores.calibrate_isotonic].sort_values("score")
    assert isotonic.p.is_monotonic_increasing and isotonic.n_rows.sum() == len(
        calibration_set
    )
    assert (isotonic.p * isotonic.n_rows).sum() == pytest.approx(
        calibration_set.label.sum()
    )


def test_columns_match_on_empty_input_and_probabilities_are_valid(
    spark, results, empty
):
    for query, result in results.items():
        assert list(result.columns) == list(run_all(spark, empty)[query].columns)
        assert "p" not in result or result.p.between(0, 1).all()
