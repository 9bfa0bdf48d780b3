"""Experiment tracking jobs on `training_runs`, `run_metrics`, `metric_files` and `boost_losses`."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.metric_records import load_records, save_records
from riskloom.session import checkpoint_frame, resolve_output_dir
from riskloom.sources.metric_files import parse_metric_files
from riskloom.sources.stored import output_table
from riskloom.sources.tables import read_table
from riskloom.tracking import losses, metric_log, records, runs
from riskloom.tracking.store import RunStore


def read_metric_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the JSON metrics records of all models into a common schema, and quarantine invalid records."""
    return load_records(
        read_table(spark, data_dir, "metric_files"),
        resolve_output_dir(spark, output_dir),
    )


def save_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the latest metrics record for each model."""
    return save_records(
        read_table(spark, data_dir, "metric_files"),
        resolve_output_dir(spark, output_dir),
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all models by their latest AUC, and record the best model and its run."""
    leaderboard_df = records.build_leaderboard(
        parse_metric_files(
            read_table(spark, data_dir, "metric_files"), finite_only=True
        )
    )
    if best_row := leaderboard_df.where("is_best").first():
        RunStore(spark, resolve_output_dir(spark, output_dir)).chosen_model().replace(
            best_row.asDict()
        )
    return leaderboard_df


def reconcile_metric_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile saved records with the run log, and write out the runs whose metrics must be saved again."""
    parsed_df = parse_metric_files(read_table(spark, data_dir, "metric_files"))
    reconciliation_df = checkpoint_frame(
        records.reconcile(*_read_run_tables(spark, data_dir), parsed_df)
    )
    output_table(spark, output_dir, "runs_to_save_again").replace(
        reconciliation_df.where("state IN ('unsaved', 'differs')")
    )
    return reconciliation_df


def run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one record per finished run, with its parameters and normalised metric names."""
    table = output_table(spark, output_dir, "run_records")
    table.upsert(
        runs.get_finished_run_records(*_read_run_tables(spark, data_dir)), ["run_id"]
    )
    return table.read().drop("params")


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per run and parameter, flagging parameters logged with conflicting values."""
    return runs.get_latest_parameter_values(
        read_table(spark, data_dir, "training_runs")
    )


def metrics_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parameter values gave the best AUC in each experiment."""
    return runs.auc_by_parameter(*_read_run_tables(spark, data_dir))


def best_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each experiment's best run changed, and how long each run remained the best."""
    return runs.get_best_run_history(*_read_run_tables(spark, data_dir))


def logged_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the flattened metrics in the log back into per-class classification reports."""
    return metric_log.pivot_class_reports(read_table(spark, data_dir, "run_metrics"))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged loss curve, reporting the stopping round and any missed improvement."""
    return losses.stopping_points(read_table(spark, data_dir, "boost_losses"))


def _read_run_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_runs"), read_table(
        spark, data_dir, "run_metrics"
    )
