"""Jobs that evaluate the scores of earlier runs (`run_scores`)."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation import approximate, cohorts, ranking, reports, roc
from riskloom.session import checkpoint_frame, resolve_output_dir
from riskloom.sources.stored import output_table
from riskloom.sources.tables import read_table
from riskloom.tracking.metric_log import (
    OPTIMAL_NAMES,
    unpivot_metrics,
    unpivot_class_report,
)


def evaluate_optimal_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each run's threshold by Youden's J, log metrics at that threshold, and record runs missing a class."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    metrics = checkpoint_frame(
        roc.optimal_threshold_metrics(_read_scores(spark, data_dir))
    )
    _upsert_metrics(
        unpivot_metrics(metrics.where(roc.HAS_BOTH_LABELS), OPTIMAL_NAMES), resolved_dir
    )
    single_class_runs = metrics.where(f"NOT ({roc.HAS_BOTH_LABELS})").select(
        "run_id", "positives", "negatives"
    )
    output_table(spark, resolved_dir, "runs_lacking_a_label").replace(single_class_runs)
    return metrics


def evaluate_default_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC and its classification metrics when scores above 0.5 predict a loan default."""
    return roc.metrics_at(_read_scores(spark, data_dir))


def roc_curve_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the full ROC curve of every run, with one point per distinct score."""
    return output_table(spark, output_dir, "roc_curves").replace(
        roc.roc_points(_read_scores(spark, data_dir))
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each run's confusion matrix at the default threshold and at its optimal threshold."""
    matrices = reports.confusion_matrices(_read_scores(spark, data_dir))
    return output_table(spark, output_dir, "confusion_matrices").replace(matrices)


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and log each run's per-class precision, recall, F1 and support, with macro and weighted averages."""
    report = checkpoint_frame(reports.class_report(_read_scores(spark, data_dir)))
    _upsert_metrics(unpivot_class_report(report), output_dir)
    return report


def threshold_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the prediction for each score at its run's optimal threshold."""
    predictions = reports.threshold_decisions(_read_scores(spark, data_dir))
    return output_table(spark, output_dir, "decisions").replace(
        predictions.sortWithinPartitions("run_id")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's errors, precision and recall at thresholds from 0% to 100%."""
    return reports.threshold_sweep(_read_scores(spark, data_dir))


def log_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's unweighted and class-weighted log loss."""
    return reports.log_losses(_read_scores(spark, data_dir))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run per level of each categorical column, using the run's overall optimal threshold."""
    return cohorts.metrics_by_category(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "loan_applications")
    )


def threshold_on_later_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's threshold out of time: tune on earlier scores and evaluate on later ones to avoid leakage."""
    return cohorts.threshold_on_later_scores(_read_scores(spark, data_dir))


def compare_with_baseline_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the baseline (the most widely used run), using only loans scored by both."""
    return cohorts.compare_with_baseline(_read_scores(spark, data_dir))


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision, and an AUC confidence interval to distinguish real gains from noise."""
    return ranking.auc_intervals(_read_scores(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's gains table: the defaults and good loans captured by declining the highest-risk deciles."""
    return ranking.gains_table(_read_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's calibration against observed default rates before its scores are used as probabilities."""
    return ranking.calibration_table(_read_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.002, with guaranteed bounds and without sorting the scores."""
    return approximate.estimate_roc_auc(_read_scores(spark, data_dir))


def approx_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold per run whose Youden's J is within 0.005 of the optimum, with exact counts and no sort."""
    return approximate.estimate_optimal_threshold(_read_scores(spark, data_dir))


def approx_roc_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a downsampled ROC curve per run, small enough to plot."""
    curves = approximate.downsampled_roc_curve(_read_scores(spark, data_dir))
    return output_table(spark, output_dir, "thinned_roc_curves").replace(curves)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _upsert_metrics(metric_rows: DataFrame, output_dir: str | None) -> None:
    table = output_table(metric_rows.sparkSession, output_dir, "evaluation_metrics")
    table.upsert(metric_rows, ["run_id", "metric_name"])
