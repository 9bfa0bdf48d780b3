"""Streaming jobs that monitor runs: model performance as labels arrive, logged metrics and loss curves."""

from pyspark.sql import DataFrame

from riskloom.evaluation.roc import (
    IS_USABLE,
    LABEL_COUNTS,
    LABEL_TOTALS,
    ROC_AUC,
    binned_steps,
)
from riskloom.functions.confusion import ABOVE_DEFAULT, METRICS, confusion_counts
from riskloom.functions.sql import aliased_columns
from riskloom.functions.time import utc_date
from riskloom.schema import HAS_LABEL
from riskloom.streaming.job import StreamJob, create_aggregate_job, create_rollup_job
from riskloom.tracking.losses import curve_states, curve_stretches
from riskloom.tracking.metric_log import get_latest_metric_values

SCORE_BINS = 10_240


def daily_confusion(scores_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain confusion counts and metrics per run and UTC day in `daily_confusion`, using the default rule."""
    date_cols = aliased_columns(score_date=utc_date("scored_at"))
    count_aggs = aliased_columns(
        **confusion_counts(f"if({IS_USABLE}, {ABOVE_DEFAULT}, NULL)"),
        n_unusable=f"count_if(({IS_USABLE}) IS NOT TRUE)",
    )
    daily_df = (
        scores_df.groupBy("run_id", *date_cols)
        .agg(*count_aggs)
        .select("*", *aliased_columns(**METRICS))
    )
    return create_aggregate_job(
        daily_df, ["run_id", "score_date"], output_dir, "daily_confusion"
    )


def running_auc(scores_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each run's approximate AUC in `running_auc`, using label counts in `SCORE_BINS` equal-width bins.

    State per run is bounded regardless of score volume, and a high-volume run's bins are distributed across all tasks.
    Only scores in the same bin, which differ by less than 0.0001, are treated as ties.
    """
    bins_df = (
        scores_df.where(f"{HAS_LABEL} AND score BETWEEN 0 AND 1")
        .groupBy("run_id", *aliased_columns(bin=f"int(score * {SCORE_BINS})"))
        .agg(*aliased_columns(**LABEL_COUNTS, last_scored_at="max(scored_at)"))
    )

    def estimate_auc(stored_bins_df: DataFrame) -> DataFrame:
        summary_aggs = aliased_columns(
            **LABEL_TOTALS, last_scored_at="max(last_scored_at)", roc_auc=ROC_AUC
        )
        return (
            binned_steps(stored_bins_df.withColumnRenamed("bin", "score"))
            .groupBy("run_id")
            .agg(*summary_aggs)
        )

    return create_rollup_job(
        bins_df, "run_id", "bin", estimate_auc, output_dir, "running_auc"
    )


def track_latest_metrics(run_metrics_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest value per run and metric in `metric_values`, handling duplicates and corrections."""
    return create_aggregate_job(
        get_latest_metric_values(run_metrics_df),
        ["run_id", "metric_name"],
        output_dir,
        "metric_values",
    )


def track_boosting_loss(boost_losses_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each boosting run's last and best round, and whether its test loss has plateaued, in `loss_states`."""
    return create_rollup_job(
        curve_stretches(boost_losses_df),
        "run_id",
        "stretch",
        curve_states,
        output_dir,
        "loss_states",
    )
