"""Streaming jobs that process all available input and then stop.

Reruns with the same `output_dir` are incremental: only files added since the previous run are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import resolve_output_dir
from riskloom.sources.tables import read_table, stream_table, table_path
from riskloom.streaming import applications, monitoring
from riskloom.streaming.dataset_files import load_dataset_files


def stream_load_dataset_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest raw CSV files into a cleaned, deduplicated table."""
    return load_dataset_files(
        spark,
        table_path(data_dir, "dataset_lines"),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def stream_clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the application stream and write each message exactly once."""
    return applications.clean_application_stream(
        _stream_applications(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest default risk score per loan and linear model as applications and corrections arrive."""
    models_df = read_table(spark, data_dir, "saved_models")
    return applications.score_application_stream(
        _stream_applications(spark, data_dir),
        models_df,
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the scaler's means and standard deviations from the application stream."""
    return applications.track_scaler_statistics(
        _stream_applications(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_unseen_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the application stream for unseen category levels, which would silently be encoded as zeros."""
    reference_df = read_table(spark, data_dir, "loan_applications")
    return applications.unseen_levels(
        _stream_applications(spark, data_dir),
        reference_df,
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's daily confusion matrix and metrics as labelled scores arrive."""
    score_stream = stream_table(spark, data_dir, "run_scores")
    return monitoring.daily_confusion(
        score_stream, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_running_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an approximate AUC per run over an unbounded stream, without retaining individual scores."""
    score_stream = stream_table(spark, data_dir, "run_scores")
    return monitoring.running_auc(
        score_stream, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_latest_metric_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value per run and metric from the metric log."""
    metric_stream = stream_table(spark, data_dir, "run_metrics")
    return monitoring.track_latest_metrics(
        metric_stream, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_loss_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor active boosting runs and flag those whose test loss has stopped improving."""
    loss_stream = stream_table(spark, data_dir, "boost_losses")
    return monitoring.track_boosting_loss(
        loss_stream, resolve_output_dir(spark, output_dir)
    ).catch_up()


def _stream_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "incoming_applications")
