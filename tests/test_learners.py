"""Test model fitting, explanation and calibration against brute force on synthetic data."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.results import collect_sorted_rows
from wardline.risk import evaluation
from wardline.risk.calibration import IsotonicMap, PlattCurve
from wardline.risk.features import FEATURES, MODEL_INPUTS
from wardline.risk.learners import BoostedTrees, LogisticModel, TrainingSet
from wardline.risk.models import RiskModel, UncalibratedModelError, select_best_model
from wardline.sources.tables import create_small_dataframe

INPUTS = list(MODEL_INPUTS)
AS_OF = date(2022, 1, 1)


def generate_training_data(seed: int, n_rows: int) -> pd.DataFrame:
    """Generate labelled rows with a known signal and one constant feature.

    Risk increases with age, and with falls only for people who live alone.
    """
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.integers(0, 2, (n_rows, len(INPUTS))).astype(float), columns=INPUTS
    )
    pdf = pdf.assign(age=rng.uniform(65, 100, n_rows), gp_trend=0.1)
    risk = brute_force.sigmoid((pdf.age - 95) / 8 + 3 * pdf.falls_12m * pdf.lives_alone)
    labels = (rng.random(n_rows) < risk).astype("int32")
    return pdf.assign(person_id=range(n_rows), as_of=AS_OF, label=labels, risk=risk)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(spark.createDataFrame(generate_training_data(1, 2000)))


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(generate_training_data(2, 1000))


@pytest.fixture(scope="module")
def logistic(training):
    return LogisticModel.fit(training)


@pytest.fixture(scope="module")
def trees(training):
    return BoostedTrees.fit(training)


@pytest.fixture(params=["logistic", "trees"])
def learner(request):
    return request.getfixturevalue(request.param)


def build_score_counts(spark, scores, labels):
    labelled_df = create_small_dataframe(
        spark, zip(map(float, scores), labels), "score double, label int"
    )
    return evaluation.count_by_score(labelled_df)


def test_logistic_fit_matches_regularised_optimum(logistic):
    pdf = generate_training_data(1, 2000)
    standardised = ((pdf[INPUTS] - pdf[INPUTS].mean()) / pdf[INPUTS].std()).assign(
        gp_trend=0.0
    )
    expected = brute_force.logistic_fit(
        standardised.to_numpy(), pdf.label.to_numpy(), penalty=0.005
    )
    assert list(logistic.odds_ratios().values()) == pytest.approx(
        np.exp(expected), rel=1e-5
    )
    assert logistic.odds_ratios()["gp_trend"] == 1


def test_holdout_pr_auc_is_close_to_true_risk_pr_auc(learner, held_out):
    scored = learner.with_margin(held_out).toPandas()
    true_risk_pr_auc = brute_force.pr_auc(scored.risk, scored.label)
    assert brute_force.pr_auc(scored.margin, scored.label) > 0.9 * true_risk_pr_auc


def test_contributions_sum_to_margin(learner, held_out):
    pdf = learner.with_contributions(learner.with_margin(held_out)).toPandas()
    contributions = np.stack(pdf.contributions)
    assert np.allclose(
        pdf.base_value + contributions.sum(axis=1), pdf.margin, atol=1e-9
    )
    assert not contributions[:, INPUTS.index("gp_trend")].any()


def test_tree_contributions_match_shapley_values(spark, trees, held_out, tmp_path):
    trees.save(spark, str(tmp_path))
    node_rows = (
        spark.read.parquet(f"{tmp_path}/trees/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def expectation(node, row, coalition):
        if node.leftChild < 0:
            return node.prediction
        left = nodes[node.treeID, node.leftChild]
        right = nodes[node.treeID, node.rightChild]
        if node.split.featureIndex not in coalition:
            weighted = [
                child.rawCount * expectation(child, row, coalition)
                for child in (left, right)
            ]
            return sum(weighted) / node.rawCount
        goes_left = (
            row[INPUTS[node.split.featureIndex]]
            <= node.split.leftCategoriesOrThreshold[0]
        )
        return expectation(left if goes_left else right, row, coalition)

    for row in trees.with_contributions(held_out).take(8):
        expected = np.zeros(len(INPUTS))
        for tree_id, weight in enumerate(trees.ensemble.treeWeights):
            split_features = {
                n.split.featureIndex
                for n in node_rows
                if n.treeID == tree_id and n.leftChild >= 0
            }
            value_fn = partial(expectation, nodes[tree_id, 0], row)
            for feature_index, value in brute_force.shapley_values(
                split_features, value_fn
            ).items():
                expected[feature_index] += 2 * weight * value
        assert row.contributions == pytest.approx(expected, abs=1e-12)


def test_saved_model_round_trips_and_rejects_overwrite(
    spark, learner, held_out, tmp_path
):
    model = RiskModel(learner, dict.fromkeys(FEATURES, 0.0), AS_OF, 2000).calibrated_on(
        held_out
    )
    model.save(spark, f"{tmp_path}/v1")
    scored = collect_sorted_rows(
        RiskModel.load(spark, f"{tmp_path}/v1").score(held_out, AS_OF)
    )
    assert scored == collect_sorted_rows(model.score(held_out, AS_OF))
    prevalence = generate_training_data(2, 1000).label.mean()
    assert np.mean([p for _, _, p, *_ in scored]) == pytest.approx(
        prevalence, abs=0.005
    )
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/v1")


def test_non_increasing_calibration_flags_model_and_blocks_scoring(
    spark, logistic, held_out, tmp_path
):
    flipped_labels_df = held_out.withColumn("label", 1 - held_out.label)
    fitted = RiskModel(logistic, dict.fromkeys(FEATURES, 0.0), AS_OF, 2000)
    fitted.calibrated_on(flipped_labels_df).save(spark, f"{tmp_path}/v1")
    model = RiskModel.load(spark, f"{tmp_path}/v1")
    with pytest.raises(UncalibratedModelError):
        model.score(held_out, AS_OF)
    scored_df = model.score(held_out, AS_OF, allow_uncalibrated=True)
    assert set(collect_sorted_rows(scored_df, "calibrated")) == {(False,)}


def test_min_node_share_limits_tree_size(training, trees):
    shallow_model = BoostedTrees.fit(training, n_trees=1, min_node_share=0.4)
    assert shallow_model.ensemble.totalNumNodes == 3 < trees.ensemble.trees[0].numNodes


def test_all_negative_labels_give_constant_low_margin(held_out):
    model = BoostedTrees.fit(TrainingSet.of(held_out.where("label = 0")))
    ((margin,),) = model.with_margin(held_out).select("margin").distinct().collect()
    assert margin < -5


def test_platt_fit_matches_maximum_likelihood_estimate(spark):
    pdf = generate_training_data(3, 1500)
    scores = (pdf.risk**2).round(2)
    curve = PlattCurve.fit(build_score_counts(spark, scores, pdf.label))
    expected = brute_force.logistic_fit(scores.to_numpy(), pdf.label.to_numpy())
    assert [curve.slope, curve.intercept] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("scores", "labels"),
    [
        ([], []),
        ([0, 1], [1, 1]),
        ([0.5, 0.5], [0, 1]),
        ([0, 0.5, 0.5, 1], [1, 1, 0, 0]),
    ],
    ids=["no rows", "one label", "one score", "separated"],
)
def test_platt_fit_returns_none_without_unique_optimum(spark, scores, labels):
    assert PlattCurve.fit(build_score_counts(spark, scores, labels)) is None


@pytest.mark.parametrize("max_pools", [1000, 16])
def test_isotonic_fit_matches_max_min_formula(spark, tmp_path, many_tasks, max_pools):
    pdf = generate_training_data(4, 600)
    near_ties = np.nextafter((30 * pdf.risk).round() / 30, pdf.lives_alone)
    counts_df = build_score_counts(spark, near_ties, pdf.label)
    IsotonicMap.fit(counts_df, max_pools).save(spark, str(tmp_path))
    calibrated_df = IsotonicMap.load(spark, str(tmp_path)).with_p(counts_df)
    _, n_rows, n_positive, p = zip(*collect_sorted_rows(calibrated_df))
    assert p == pytest.approx(brute_force.isotonic_fit(n_rows, n_positive))


@pytest.mark.parametrize(
    ("tree_area", "chosen"), [(0.305, "plain_a"), (0.32, "trees"), (None, "plain_a")]
)
def test_selects_simple_model_unless_clearly_outperformed(tree_area, chosen):
    assert (
        select_best_model(
            {"plain_b": 0.3, "plain_a": 0.3, "lost": None}, {"trees": tree_area}
        )
        == chosen
    )
