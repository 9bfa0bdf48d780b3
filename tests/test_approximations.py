"""Approximate jobs stay within their error bounds, even for tied scores and scores in a very narrow range."""

from datetime import UTC, datetime

import numpy as np
import pytest

from riskloom.operators.validation import QUANTILES
from riskloom.queries import applications, evaluation, streams
from tests import brute_force
from tests.support import add_rows, write_tables

RNG = np.random.default_rng(5)
LABELS = (RNG.random(9000) < 0.4).astype(int)
SMOOTH_SCORES = brute_force.sigmoid(RNG.normal(size=len(LABELS)) + LABELS)
SCORES = {
    "smooth": SMOOTH_SCORES,
    "narrow": 0.5 + SMOOTH_SCORES * 1e-9,
    "stepped": SMOOTH_SCORES.round(1),
    "one third tied": np.where(RNG.random(len(LABELS)) < 1 / 3, 0.55, SMOOTH_SCORES),
    "inverse": 1 - LABELS / 2 - SMOOTH_SCORES / 4,
    "constant": np.zeros(len(LABELS)),
}


def build_score_rows():
    rows = [
        (run_id, *pair)
        for run_id, scores in SCORES.items()
        for pair in zip(LABELS.tolist(), scores.tolist())
    ]
    rows += [
        ("smooth", 1, float("nan")),
        ("smooth", None, 0.5),
        ("smooth", 2, 0.5),
        ("one label", 0, 0.5),
    ]
    scored_at = datetime(2025, 1, 1, tzinfo=UTC)
    return [
        dict(zip(["run_id", "defaulted", "score"], row), scored_at=scored_at)
        for row in rows
    ]


def compute_roc_rates(scores, thresholds):
    """Return the false positive rate and true positive rate at each threshold."""
    sorted_by_class = [np.sort(scores[LABELS == label]) for label in (0, 1)]
    return np.column_stack(
        [
            1 - np.searchsorted(class_scores, thresholds) / len(class_scores)
            for class_scores in sorted_by_class
        ]
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("scores"), {"run_scores": build_score_rows()}
    )


def test_approx_auc_is_within_tolerance_and_bounds_contain_exact_auc(spark, data_dir):
    estimates = {
        row.run_id: row for row in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert estimates["one label"][1:] == (0, 1, None, None, None)
    for run_id, scores in SCORES.items():
        estimate = estimates[run_id]
        exact = brute_force.roc_auc(LABELS, scores)
        assert (estimate.negatives, estimate.positives) == tuple(np.bincount(LABELS))
        assert estimate.roc_auc == pytest.approx(exact, abs=0.002)
        assert estimate.lower_bound - 1e-9 <= exact <= estimate.upper_bound + 1e-9
        assert (
            0
            <= estimate.lower_bound
            <= estimate.upper_bound
            <= min(1, estimate.lower_bound + 0.01)
        )


def test_approx_threshold_is_near_optimal_with_exact_counts(
    spark, data_dir, as_if_huge
):
    estimates = {
        row.run_id: row
        for row in evaluation.approx_optimal_threshold(spark, data_dir).collect()
    }
    assert set(estimates) == set(SCORES)
    for run_id, scores in SCORES.items():
        estimate = estimates[run_id]
        assert (estimate.fp, estimate.tp) == tuple(
            np.bincount(LABELS[scores >= estimate.threshold], minlength=2)
        )
        assert estimate.youden_j == pytest.approx(
            float(brute_force.youden_j(LABELS, scores, estimate.threshold))
        )
        assert estimate.youden_j >= max(
            0, np.diff(compute_roc_rates(scores, scores)).max() - 0.005
        )


def test_downsampled_roc_curve_has_exact_points_and_bounded_size_and_error(
    spark, data_dir
):
    curves = evaluation.approx_roc_curve(spark, data_dir).orderBy("point_no").toPandas()
    assert set(curves.run_id) == set(SCORES)
    for run_id, curve in curves.groupby("run_id"):
        scores = SCORES[run_id]
        points = curve[["fpr", "tpr"]].to_numpy()
        assert curve.point_no.tolist() == list(range(len(curve))) and len(curve) <= 256
        assert (np.diff(curve.threshold) < 0).all() and points[[0, -1]].tolist() == [
            [0, 0],
            [1, 1],
        ]
        np.testing.assert_allclose(
            points, compute_roc_rates(scores, curve.threshold), atol=1e-12
        )
        assert (
            np.abs(compute_roc_rates(scores, scores)[:, None] - points)
            .max(axis=2)
            .min(axis=1)
            .max()
            <= 0.02
        )


def test_running_auc_error_is_bounded_by_near_ties(spark, tmp_path):
    rows = build_score_rows()
    for batch in rows[::2], rows[1::2]:
        add_rows(tmp_path, "run_scores", batch)
        result_df = streams.stream_running_auc(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    estimates = {row.run_id: row for row in result_df.collect()}
    assert estimates["one label"].roc_auc is None
    for run_id, scores in SCORES.items():
        score_diffs = np.abs(
            np.subtract.outer(scores[LABELS == 1], scores[LABELS == 0])
        )
        error_bound = np.mean((score_diffs > 0) & (score_diffs < 0.0001)) / 2
        assert (estimates[run_id].negatives, estimates[run_id].positives) == tuple(
            np.bincount(LABELS)
        )
        assert estimates[run_id].roc_auc == pytest.approx(
            brute_force.roc_auc(LABELS, scores), abs=error_bound + 1e-12
        )


def test_column_profile_has_exact_counts_and_quantiles_within_tolerance(
    spark, tmp_path
):
    columns = {
        "income": 1e5 * SMOOTH_SCORES**4,
        "age": (SMOOTH_SCORES * 50 - 25).round(),
        "dtiratio": np.where(SMOOTH_SCORES > 0.7, np.inf, 1),
    }
    rows = [
        {
            "row_no": row_no,
            "defaulted": label,
            **{name: float(values[row_no]) for name, values in columns.items()},
        }
        for row_no, label in enumerate(LABELS.tolist())
    ]
    data_dir = write_tables(
        tmp_path,
        {"loan_applications": [*rows, {"row_no": -1, "defaulted": 3, "age": 1e9}]},
    )
    profile = applications.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 18
    for row in profile:
        all_values = columns.get(row.column_name, np.full(len(LABELS), np.nan))[
            LABELS == row.defaulted
        ]
        values = all_values[np.isfinite(all_values)]
        assert (row.n_values, row.n_missing) == (
            len(values),
            len(all_values) - len(values),
        )
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        for name, probability in QUANTILES.items():
            if len(values):
                assert (
                    np.mean(values < row[name]) - 0.005
                    <= probability
                    <= np.mean(values <= row[name]) + 0.005
                )
            else:
                assert row[name] is None
