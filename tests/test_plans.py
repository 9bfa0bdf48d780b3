"""Test physical plan properties that determine job performance on large tables."""

import re

import pytest

from riskloom.operators.cleaning import clean_values
from riskloom.operators.validation import validate_loans
from riskloom.plans.preprocessing import read_examples
from riskloom.queries import applications, evaluation, features, tracking
from riskloom.sources.dataset_csv import parse_lines
from riskloom.sources.tables import read_table
from tests.support import session_settings

# The JVM does not JIT-compile methods above this size in bytes; it interprets them, which is much slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [evaluation.evaluate_default_threshold, evaluation.log_loss_by_run]
)
def test_evaluation_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "ReadSchema: struct<run_id:string,defaulted:int,score:double>" in plan
    assert re.search(
        r"PushedFilters: .*In\(defaulted, \[0,1\]\).*LessThan\(score,Infinity\)", plan
    )
    assert count_shuffles(plan) == 1


def test_reading_one_split_prunes_partitions_and_columns(spark, sample_dir, plan_of):
    plan = plan_of(read_examples(spark, sample_dir).rows("test").select("row_no"))
    assert (
        re.search(r"PartitionFilters: .*split#\d+ = test", plan)
        and "ReadSchema: struct<row_no:bigint>" in plan
    )


def test_metric_name_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "In(metric_name, [roc_auc,roc_auc_optimal])" in plan_of(
        tracking.metrics_by_parameter(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.standardize_features,
        features.sample_weights,
        applications.one_hot_encode,
    ],
)
def test_fitted_statistics_are_applied_without_joins_shuffles_or_python_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search("Exchange|Join|Python", plan_of(query(spark, sample_dir)))


def test_codegen_for_widest_expressions_stays_below_jit_limit(
    spark, sample_dir, plan_of
):
    loans_df = read_table(spark, sample_dir, "loan_applications")
    dfs = [
        parse_lines(read_table(spark, sample_dir, "dataset_lines")),
        validate_loans(loans_df).sortWithinPartitions("status"),
        clean_values(loans_df).distinct(),
        applications.transform_incoming_applications(spark, sample_dir),
    ]
    for df in dfs:
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < JIT_METHOD_SIZE_LIMIT
        )
