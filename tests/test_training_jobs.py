"""End-to-end tests for the tree training jobs: holdout performance, reported metrics, and saved artifacts."""

import math
import os
from dataclasses import replace

import numpy as np
import pytest
from riskloom.models.persistence import load_model
from riskloom.plans import recipes, tuning
from riskloom.plans.metric_records import save_records
from riskloom.queries import training
from riskloom.sources.metric_files import parse_metric_files
from riskloom.sources.stored import StoredTable
from riskloom.tracking import records
from riskloom.tracking.store import RunStore
from tests import brute_force
from tests.loans import as_examples, generate_prepared_loans, write_prepared_tables

LOANS = generate_prepared_loans()
TRAIN = LOANS.of_split("train")
TEST = LOANS.of_split("test")
BEST_FEATURE_AUC = brute_force.best_single_feature_auc(TEST.labels, TEST.features)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_prepared_tables(tmp_path_factory.mktemp("prepared"), LOANS)


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path))


def read_logged_params(store):
    return {
        param.param_name: param.param_value
        for param in store.read("training_runs").first().params
    }


def test_threshold_is_selected_on_validation_split(spark, data_dir, store):
    results = (
        training.train_with_validation_split(spark, data_dir, store.path)
        .orderBy("row_no")
        .toPandas()
    )
    validation, test = (
        results[results.held_as == split] for split in ("validation", "test")
    )
    assert len(validation) == math.ceil(len(TRAIN.labels) / 5) and set(
        validation.row_no
    ) < set(TRAIN.row_no)
    assert abs(validation.defaulted.sum() - len(validation) * TRAIN.labels.mean()) < 1
    assert test.row_no.tolist() == TEST.row_no.tolist()
    assert set(results.threshold) == {
        brute_force.optimal_threshold(validation.defaulted, validation.score)
    }
    np.testing.assert_allclose(
        results.f1, brute_force.decision_metrics(TEST.labels, test.prediction)["f1"]
    )
    np.testing.assert_allclose(
        results.roc_auc, brute_force.roc_auc(TEST.labels, test.score)
    )
    assert results.roc_auc.min() > BEST_FEATURE_AUC
    assert read_logged_params(store)["watched_split"] == "validation"


def test_tree_search_logs_all_trials_and_saves_best_model(spark, store):
    candidates = [
        replace(tuning.TREE_CANDIDATES[0], trees=4),
        replace(tuning.TREE_CANDIDATES[-1], rounds=12),
    ]
    trials = tuning.search_trees(as_examples(spark, LOANS), store, candidates).collect()
    [best] = [trial for trial in trials if trial.is_best]
    assert [trial.trees for trial in trials] == [1, 2, 4, 3, 6, 12]
    assert best.validation_roc_auc == max(trial.validation_roc_auc for trial in trials)
    assert (
        store.read("training_runs").count() == 6
        and store.chosen_model().read()["trial_no"] == best.trial_no
    )
    model = load_model(spark, f"{store.path}/best_model").model
    auc = brute_force.roc_auc(
        TEST.labels,
        brute_force.leaf_sums(model.nodes, model.feature_names, TEST.features),
    )
    assert best.test_roc_auc == pytest.approx(auc) and auc > BEST_FEATURE_AUC


@pytest.mark.parametrize("name", ["boosting_loss_curve", "tree_parameter_search"])
def test_full_loss_curve_and_parameter_search_beat_baseline_auc(
    spark, data_dir, side_by_side, name
):
    results = side_by_side(
        lambda query_name: getattr(training, query_name)(spark, data_dir).toPandas()
    )
    assert results.test_roc_auc.dropna().iloc[-1] > BEST_FEATURE_AUC + 0.05
    if name == "boosting_loss_curve":
        assert results.round_no.tolist() == list(range(1, 101))
        assert (np.diff([math.log(2), *results.balanced_train_loss[9::10]]) < 0).all()
    else:
        assert (
            set(results.model_kind) == {"forest", "boost"}
            and results.is_best.sum() == 1
        )


def test_comparison_ranks_all_models_and_run_logs_match_metric_records(
    spark, data_dir, store
):
    ranking = (
        training.train_and_compare_models(spark, data_dir, store.path)
        .orderBy("model_rank")
        .collect()
    )
    assert {row.model_name for row in ranking} == {
        "logit",
        "discriminant",
        "forest",
        "boost",
        "early_boost",
    }
    assert {row.n_train for row in ranking} == {len(TRAIN.complete().labels)}
    assert {row.n_test for row in ranking} == {len(TEST.complete().labels)}
    assert [row.roc_auc for row in ranking] == sorted(
        (row.roc_auc for row in ranking), reverse=True
    )
    assert [row.is_best for row in ranking] == [True, False, False, False, False]
    assert ranking[-1].roc_auc > BEST_FEATURE_AUC

    parsed_df = parse_metric_files(store.read("metric_files"))
    reconciled = records.reconcile(
        store.read("training_runs"), store.read("run_metrics"), parsed_df
    ).collect()
    assert [row.state for row in reconciled] == ["ok"] * 5
    best = records.build_leaderboard(parsed_df).where("is_best").first()
    assert (
        best.model_name
        == ranking[0].model_name
        == store.chosen_model().read()["model_name"]
    )

    curves = (
        training.training_run_artifacts(spark, data_dir, store.path)
        .orderBy("point_no")
        .toPandas()
    )
    assert store.read("training_runs").count() == 5
    for model in ranking:
        scores = (
            store.artifact(store.record(model.model_name).read()["run_id"], "scores")
            .read()
            .toPandas()
        )
        assert_artifacts_match_model(
            curves[curves.model_name == model.model_name], scores, model
        )


def assert_artifacts_match_model(curve, scores, model):
    thresholds = np.array([np.inf, *np.unique(scores.score)[::-1]])
    assert (
        curve.point_no.tolist() == list(range(len(thresholds)))
        and curve.threshold.tolist() == thresholds.tolist()
    )
    for rate, label in ("tpr", 1), ("fpr", 0):
        meets_threshold = (
            scores.score[scores.defaulted == label].to_numpy() >= thresholds[:, None]
        )
        np.testing.assert_allclose(curve[rate], meets_threshold.mean(axis=1))
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(model.roc_auc)
    threshold_rule = (
        ("default", 0.5) if model.threshold is None else ("optimal", model.threshold)
    )
    predicted = (
        scores.score > 0.5
        if model.threshold is None
        else scores.score >= model.threshold
    )
    tn, fp, fn, tp = np.bincount(2 * scores.defaulted + predicted, minlength=4)
    summary_rows = curve.loc[:, "positives":].drop_duplicates().to_numpy().tolist()
    assert summary_rows == [
        [tp + fn, fp + tn, model.roc_auc, *threshold_rule, tp, fp, fn, tn]
    ]


def test_metric_files_have_unique_ids_and_per_file_modification_times(store, tmp_path):
    for run_id in "older", "newer":
        for config in recipes.COMPARISON_CONFIGS:
            store.save_record({"model_name": config.model_name, "run_id": run_id})
    for path in tmp_path.glob("metric_files/*/v2.json"):
        os.utime(path, (0, 0))
    assert store.read("metric_files").select("file_id").distinct().count() == 10
    # Simulate corrupt records with truncated JSON.
    for model_name in "logit", "forest":
        (tmp_path / "metric_files" / model_name / "v3.json").write_text(
            f'{{"model_name": "{model_name}'
        )
    for _ in range(2):
        assert [
            row.run_id
            for row in save_records(store.read("metric_files"), store.path).collect()
        ] == ["newer"] * 5
    assert (
        StoredTable(store.spark, f"{store.path}/quarantine/metric_files").read().count()
        == 2
    )
