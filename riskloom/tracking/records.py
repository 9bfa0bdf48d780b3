"""Analyses of parsed metrics records: latest record per model, leaderboard, and reconciliation with the run log."""

from pyspark.sql import DataFrame

from riskloom.functions.numeric import finite
from riskloom.functions.sql import literal, aliased_columns, struct_of
from riskloom.operators.frames import latest_per_key
from riskloom.operators.ordered import with_window_aggregates, group_sum, running_sum
from riskloom.session import checkpoint_frame
from riskloom.sources.metric_files import METRIC_COLUMNS
from riskloom.tracking.metric_log import get_logged_aucs
from riskloom.tracking.runs import IS_FINISHED

RECORD_ORDER = ("written_at", "file_id")

_AUC_TOLERANCE = "1e-9"


def get_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each model. Missing values are never filled from older records."""
    valid_df = parsed_df.where("is_valid").select(
        "model_name", "file_id", "written_at", "run_id", *METRIC_COLUMNS
    )
    return latest_per_key(valid_df, ["model_name"], RECORD_ORDER)


def build_leaderboard(parsed_df: DataFrame) -> DataFrame:
    """Rank models by the AUC of their latest record. Ties share a rank; `is_best` breaks ties by ascending name."""
    valid_df = parsed_df.where("is_valid").select(
        "model_name", "run_id", *RECORD_ORDER, "roc_auc", "f1"
    )
    latest_expr = f"max_by(struct(run_id, roc_auc, f1), {struct_of(RECORD_ORDER)})"
    metric_columns = aliased_columns(
        roc_auc=finite("newest.roc_auc"),
        f1=finite("newest.f1"),
        is_ranked="roc_auc IS NOT NULL",
    )
    models_df = checkpoint_frame(
        latest_per_key(valid_df, ["model_name", "run_id"], RECORD_ORDER)
        .groupBy("model_name")
        .agg(*aliased_columns(newest=latest_expr, n_runs="count(*)"))
        .select("model_name", "newest.run_id", "n_runs", *metric_columns)
    )
    best_model = (
        models_df.where("is_ranked")
        .orderBy(["roc_auc", "model_name"], ascending=[False, True])
        .first()
    )
    count_aggregates = [running_sum("n_no_better", "1"), group_sum("n_models", "1")]
    rank_columns = aliased_columns(
        model_rank="if(is_ranked, int(n_models - n_no_better + 1), NULL)",
        is_best=f"model_name <=> {literal(best_model.model_name if best_model else None)}",
    )
    counts_df = with_window_aggregates(
        models_df, ["is_ranked"], "coalesce(roc_auc, 0)", count_aggregates
    )
    return counts_df.select(
        "model_name", "run_id", "n_runs", "roc_auc", "f1", *rank_columns
    )


def reconcile(
    training_runs: DataFrame, run_metrics: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Reconcile saved metrics records with the run log.

    Each run that finished or has a valid record gets a `state`: 'no_finished_run', 'unsaved', 'differs' or 'ok'.
    """
    finished_df = training_runs.where(IS_FINISHED).selectExpr(
        "run_id", "true AS has_finished"
    )
    aggregates = aliased_columns(
        n_files="count(*)", saved_roc_auc=f"max_by(roc_auc, {struct_of(RECORD_ORDER)})"
    )
    saved_df = parsed_df.where("is_valid").groupBy("run_id").agg(*aggregates)
    state_expr = f"""CASE WHEN has_finished IS NULL THEN 'no_finished_run'
                     WHEN n_files IS NULL THEN 'unsaved'
                     WHEN roc_auc <=> saved_roc_auc OR abs(roc_auc - saved_roc_auc) <= {_AUC_TOLERANCE} THEN 'ok'
                     ELSE 'differs' END"""
    output_columns = aliased_columns(
        state=state_expr, n_files="coalesce(n_files, 0)", logged_roc_auc="roc_auc"
    )
    return (
        finished_df.join(saved_df, "run_id", "full")
        .join(get_logged_aucs(run_metrics), "run_id", "left")
        .select("run_id", *output_columns, "saved_roc_auc")
    )
