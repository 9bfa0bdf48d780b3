"""Test logistic regression and discriminant analysis against dense reference implementations."""

import numpy as np
import pytest
from riskloom.queries import scoring, training
from riskloom.schema import FEATURES
from riskloom.tracking.store import RunStore
from tests import brute_force
from tests.loans import generate_prepared_loans, write_prepared_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import run_reference_sql, write_tables

LOANS = generate_prepared_loans(1200)
TRAIN = LOANS.complete().of_split("train")
TEST = LOANS.complete().of_split("test")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_prepared_tables(tmp_path_factory.mktemp("prepared"), LOANS)


def test_logistic_coefficients_minimize_objective(spark, data_dir):
    terms = training.logistic_coefficients(spark, data_dir).toPandas().set_index("term")
    coefficients, objective = brute_force.logistic_fit(TRAIN.features, TRAIN.labels)
    np.testing.assert_allclose(
        terms.coefficient[[*FEATURES, "intercept"]], coefficients, atol=1e-9
    )
    np.testing.assert_allclose(terms.objective, objective, rtol=1e-10)
    assert set(terms.n_rows) == {len(TRAIN.labels)}


def test_penalty_search_matches_independent_fits(spark, data_dir, tmp_path):
    trials = training.logistic_penalty_search(spark, data_dir, str(tmp_path)).collect()
    for trial in trials:
        coefficients, _ = brute_force.logistic_fit(
            *TRAIN[2:], 10.0**trial.c_exponent, trial.positive_weight
        )
        scores = brute_force.linear_scores(TEST.features, coefficients)
        assert trial.weight_norm == pytest.approx(np.linalg.norm(coefficients[:-1]))
        assert trial.log_loss == pytest.approx(
            brute_force.log_losses(TEST.labels, scores).mean()
        )
        assert trial.roc_auc == pytest.approx(
            brute_force.roc_auc(TEST.labels, scores.round(12))
        )
    assert [row.roc_auc for row in trials if row.is_best] == [
        max(row.roc_auc for row in trials)
    ]
    assert (
        RunStore(spark, str(tmp_path)).read("training_runs").count()
        == len(trials)
        == 12
    )


def test_cross_validation_returns_out_of_fold_scores(spark, data_dir):
    results = (
        training.cross_validate_logistic(spark, data_dir).orderBy("row_no").toPandas()
    )
    assert results.row_no.tolist() == TRAIN.row_no.tolist()
    assert (
        results.groupby(["defaulted", "fold_no"])
        .size()
        .groupby("defaulted")
        .agg(np.ptp)
        .max()
        <= 1
    )
    for fold_no in range(1, 6):
        fold_mask = (results.fold_no == fold_no).to_numpy()
        coefficients, _ = brute_force.logistic_fit(
            TRAIN.features[~fold_mask], TRAIN.labels[~fold_mask]
        )
        fold = results[fold_mask]
        np.testing.assert_allclose(
            fold.score,
            brute_force.linear_scores(TRAIN.features[fold_mask], coefficients),
        )
        np.testing.assert_allclose(
            fold.fold_roc_auc, brute_force.roc_auc(fold.defaulted, fold.score)
        )


def test_new_applications_are_scored_with_training_feature_encoding(
    spark, odd_dir, tmp_path
):
    raw_loans = generate_edge_case_tables()["loan_applications"]
    labels = {
        row["row_no"]: row["defaulted"]
        for row in run_reference_sql("clean_applications", odd_dir)
    }
    messages = [
        {**loan, "message_id": loan["row_no"]}
        for loan in raw_loans
        if labels.get(loan["row_no"]) in (0, 1)
    ]
    train_dir = write_tables(
        tmp_path, {"loan_applications": raw_loans, "incoming_applications": messages}
    )
    train_rows = [
        row
        for row in run_reference_sql("transform_incoming_applications", train_dir)
        if None not in row["features"]
    ]
    coefficients, _ = brute_force.logistic_fit(
        np.array([row["features"] for row in train_rows]),
        np.array([labels[row["message_id"]] for row in train_rows]),
    )
    incoming = sorted(
        run_reference_sql("transform_incoming_applications", odd_dir),
        key=lambda row: row["message_id"],
    )
    expected = brute_force.linear_scores(
        np.array([row["features"] for row in incoming], float), coefficients
    )
    scores = (
        scoring.train_and_score_incoming(spark, odd_dir)
        .orderBy("message_id")
        .toPandas()
    )
    np.testing.assert_allclose(scores.score, expected, atol=1e-9)
    np.testing.assert_array_equal(
        scores.prediction, np.where(np.isnan(expected), np.nan, expected > 0.5)
    )
