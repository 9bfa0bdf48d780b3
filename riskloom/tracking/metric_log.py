"""Metric naming conventions and conversions to and from the metric log format.

The log may contain duplicate, late or corrected entries. The most recently logged value is used, with ties
broken by the greatest value. Null and NaN values are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns

# Column names mapped to logged metric names for the default rule, the optimal threshold and per-class reports.
DEFAULT_RULE_NAMES = {
    "roc_auc": "roc_auc",
    "accuracy": "accuracy",
    "precision": "precision",
    "recall": "recall",
    "f1": "f1_score",
}
OPTIMAL_NAMES = {
    "threshold": "optimal_threshold",
    **{key: f"{name}_optimal" for key, name in DEFAULT_RULE_NAMES.items()},
}
CLASS_REPORT_NAMES = {
    "precision": "precision",
    "recall": "recall",
    "f1": "f1-score",
    "support": "support",
}

_CLASS_METRIC_PATTERN = (
    rf"r'(?s)^class_(.+)_({'|'.join(CLASS_REPORT_NAMES.values())})\z'"
)


def unpivot_metrics(
    metrics_df: DataFrame, metric_names: Mapping[str, str], prefix_expr: str = "''"
) -> DataFrame:
    """Unpivot the columns in `metric_names` into log rows, prepending the SQL `prefix_expr` to each logged name."""
    stack_args = ", ".join(
        f"{prefix_expr} || '{name}', double({column})"
        for column, name in metric_names.items()
    )
    return metrics_df.selectExpr(
        "run_id",
        f"stack({len(metric_names)}, {stack_args}) AS (metric_name, metric_value)",
        "current_timestamp() AS logged_at",
    )


def unpivot_class_report(report_df: DataFrame) -> DataFrame:
    """Unpivot a per-class report into log rows named class_<class>_<metric>."""
    return unpivot_metrics(
        report_df, CLASS_REPORT_NAMES, "'class_' || class_name || '_'"
    )


def get_latest_metric_values(run_metrics_df: DataFrame) -> DataFrame:
    """Return the latest value per run and metric, with first and last log times, entry count and a `changed` flag.

    Supports both batch and streaming DataFrames.
    """
    summary_aggs = aliased_columns(
        metric_value="max(struct(logged_at, metric_value)).metric_value",
        first_logged_at="min(logged_at)",
        last_logged_at="max(logged_at)",
        n_logged="count(*)",
        changed="min(metric_value) <> max(metric_value)",
    )
    valid_df = run_metrics_df.where(
        "metric_value IS NOT NULL AND NOT isnan(metric_value)"
    )
    return valid_df.groupBy("run_id", "metric_name").agg(*summary_aggs)


def pivot_run_metrics(run_metrics_df: DataFrame) -> DataFrame:
    """Pivot the log to one row per run, with its threshold and five metrics under canonical column names.

    `n_metrics` counts the run's distinct metric names that have a value.
    """

    def build_metric_expr(name: str) -> str:
        return f"max(if(metric_name = '{name}', metric_value, NULL))"

    metric_exprs = {
        key: f"coalesce({build_metric_expr(OPTIMAL_NAMES[key])}, {build_metric_expr(name)})"
        for key, name in DEFAULT_RULE_NAMES.items()
    }
    summary_aggs = aliased_columns(
        threshold=build_metric_expr(OPTIMAL_NAMES["threshold"]),
        **metric_exprs,
        n_metrics="count(*)",
    )
    return get_latest_metric_values(run_metrics_df).groupBy("run_id").agg(*summary_aggs)


def get_logged_aucs(run_metrics_df: DataFrame) -> DataFrame:
    """Return the `roc_auc` of each run that logged one. Other metrics are filtered out at the scan."""
    return pivot_run_metrics(
        run_metrics_df.where("metric_name IN ('roc_auc', 'roc_auc_optimal')")
    ).select("run_id", "roc_auc")


def pivot_class_reports(run_metrics_df: DataFrame) -> DataFrame:
    """Invert `unpivot_class_report`, returning the four metrics and a `complete` flag per run and class."""
    class_metrics_df = run_metrics_df.where(
        f"startswith(metric_name, 'class_') AND metric_name RLIKE {_CLASS_METRIC_PATTERN}"
    )
    parsed_name_cols = aliased_columns(
        class_name=f"regexp_extract(metric_name, {_CLASS_METRIC_PATTERN}, 1)",
        figure=f"regexp_extract(metric_name, {_CLASS_METRIC_PATTERN}, 2)",
    )
    metric_exprs = {
        key: f"max(if(figure = '{name}', metric_value, NULL))"
        for key, name in CLASS_REPORT_NAMES.items()
    }
    return (
        get_latest_metric_values(class_metrics_df)
        .select("run_id", "metric_value", *parsed_name_cols)
        .groupBy("run_id", "class_name")
        .agg(
            *aliased_columns(**metric_exprs, complete=f"count(*) = {len(metric_exprs)}")
        )
    )
