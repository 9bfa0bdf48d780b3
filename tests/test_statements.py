"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from riskloom.queries import all_queries
from riskloom.queries.statements import list_statement_names
from tests.support import assert_same_rows, run_reference_sql, rows_of

# Queries whose plan changes when a group is skewed or a lookup table is too large to broadcast.
SKEW_AWARE_QUERIES = [
    "best_run_history",
    "compare_with_baseline_run",
    "conflicting_loan_ids",
    "early_stopping_rounds",
    "evaluate_optimal_threshold",
    "fit_feature_spec",
    "gains_by_decile",
    "metrics_by_category",
    "model_leaderboard",
    "read_dataset_csv",
    "roc_curve_points",
    "threshold_on_later_scores",
    "threshold_predictions",
]


@pytest.fixture
def rows_by_query(spark, side_by_side):
    return lambda data_dir: side_by_side(
        lambda name: rows_of(all_queries()[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", list_statement_names())
def test_on_edge_case_tables(rows_by_query, odd_dir, name):
    assert_same_rows(rows_by_query(odd_dir), run_reference_sql(name, odd_dir))


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_with_skewed_groups_and_broadcast_disabled(
    rows_by_query, odd_dir, as_if_huge, name
):
    assert_same_rows(rows_by_query(odd_dir), run_reference_sql(name, odd_dir))


@pytest.mark.parametrize("name", list_statement_names())
def test_on_sample_tables(rows_by_query, sample_dir, name):
    assert_same_rows(rows_by_query(sample_dir), run_reference_sql(name, sample_dir))


@pytest.mark.parametrize("name", all_queries())
def test_on_empty_tables(rows_by_query, empty_dir, name):
    assert_same_rows(
        rows_by_query(empty_dir),
        run_reference_sql(name, empty_dir) if name in list_statement_names() else [],
    )
