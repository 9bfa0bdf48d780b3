"""Analyses of `training_runs`: one record per run, AUC by parameter value, and the history of best runs."""

from pyspark.sql import DataFrame

from riskloom.functions.numeric import finite, is_finite, parse_decimal
from riskloom.functions.sql import aliased_columns
from riskloom.operators.ordered import (
    with_window_aggregates,
    running_min,
    with_row_number,
)
from riskloom.session import checkpoint_frame
from riskloom.sources.metric_files import METRIC_COLUMNS
from riskloom.tracking.metric_log import get_logged_aucs, pivot_run_metrics

IS_FINISHED = "run_status = 'FINISHED'"


def get_finished_run_records(
    training_runs: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Return every finished run with its decision rule, metrics and `params`, even if it logged no metrics."""
    return (
        training_runs.where(IS_FINISHED)
        .join(pivot_run_metrics(run_metrics), "run_id", "left")
        .selectExpr(
            "run_id",
            "experiment",
            "model_name",
            "finished_at",
            "nvl2(threshold, 'optimal', 'default') AS decision_rule",
            *METRIC_COLUMNS,
            "coalesce(n_metrics, 0) AS n_metrics",
            "params",
        )
    )


def get_latest_parameter_values(
    training_runs: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the last logged value per run and parameter, its numeric form, and whether entries are `conflicting`."""
    aggregates = aliased_columns(
        param_value="max_by(param_value, place)",
        n_entries="int(count(*))",
        conflicting="count(param_value) NOT IN (0, count(*)) OR NOT min(param_value) <=> max(param_value)",
    )
    return (
        training_runs.selectExpr(
            "run_id",
            "experiment",
            *passthrough_columns,
            "posexplode(params) AS (place, entry)",
        )
        .select("*", "entry.*")
        .where("param_name IS NOT NULL")
        .groupBy("run_id", "param_name", "experiment", *passthrough_columns)
        .agg(*aggregates)
        .select(
            "*",
            *aliased_columns(
                number_value=finite(parse_decimal("param_value", padded=False))
            ),
        )
    )


def auc_by_parameter(training_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return the mean and best AUC of finished runs for each experiment and parameter value."""
    aggregates = aliased_columns(
        n_runs="count(*)",
        mean_roc_auc="avg(roc_auc)",
        best_roc_auc="max(roc_auc)",
        best_run_id="min_by(run_id, struct(-roc_auc, run_id))",
    )
    params_df = get_latest_parameter_values(
        _get_finished_runs_with_auc(training_runs, run_metrics), "roc_auc"
    ).where("param_value IS NOT NULL")
    return params_df.groupBy("experiment", "param_name", "param_value").agg(*aggregates)


def get_best_run_history(training_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return the runs that set a new best AUC per experiment, with sequence numbers and validity intervals."""
    sort_key = "struct(finished_at, run_id)"
    runs_df = _get_finished_runs_with_auc(training_runs, run_metrics).where(
        "finished_at IS NOT NULL"
    )
    runs_df = checkpoint_frame(
        runs_df.select("experiment", "run_id", "model_name", "roc_auc", "finished_at")
    )
    running_best = running_min("leader", "struct(-roc_auc, finished_at, run_id)")
    best_runs_df = (
        with_window_aggregates(runs_df, ["experiment"], sort_key, [running_best])
        .where("leader.run_id = run_id")
        .drop("leader")
    )
    history_df = checkpoint_frame(
        with_row_number(
            checkpoint_frame(best_runs_df), ["experiment"], sort_key, "best_no"
        )
    )
    join_keys = ["experiment", "best_no"]
    return (
        history_df.join(
            history_df.selectExpr(
                "experiment", "best_no - 1 AS best_no", "finished_at AS best_until"
            ),
            join_keys,
            "left",
        )
        .join(
            history_df.selectExpr(
                "experiment", "best_no + 1 AS best_no", "run_id AS previous_run_id"
            ),
            join_keys,
            "left",
        )
        .selectExpr(
            "experiment",
            "int(best_no) AS best_no",
            "run_id",
            "model_name",
            "roc_auc",
            "finished_at AS best_from",
            "best_until",
            "previous_run_id",
        )
    )


def _get_finished_runs_with_auc(
    training_runs: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    return training_runs.where(IS_FINISHED).join(
        get_logged_aucs(run_metrics).where(is_finite("roc_auc")), "run_id"
    )
