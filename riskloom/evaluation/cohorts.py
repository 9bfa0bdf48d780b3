"""Cohort evaluation: by loan category, by time period, and on the loans shared with a baseline run."""

from pyspark.sql import DataFrame

from riskloom.evaluation.roc import ROC_AUC, roc_auc, roc_steps, filter_usable_scores
from riskloom.evaluation.thresholds import optimal_points, optimal_thresholds
from riskloom.functions.confusion import (
    ABOVE_DEFAULT,
    F1,
    METRICS,
    REACHES_THRESHOLD,
    confusion_counts,
)
from riskloom.functions.numeric import ratio
from riskloom.functions.sql import literal, aliased_columns
from riskloom.operators.cleaning import first_version_per_loan
from riskloom.operators.encoding import unpivot_categories
from riskloom.operators.frames import get_num_partitions
from riskloom.operators.ordered import with_window_aggregates, group_sum, running_sum
from riskloom.operators.skew import join_lookup, latest_per_key_high_cardinality
from riskloom.schema import CATEGORICAL_COLUMNS, LABEL
from riskloom.session import checkpoint_frame


def metrics_by_category(scores: DataFrame, raw_loans: DataFrame) -> DataFrame:
    """Compute AUC per run and category level, plus precision and recall at the run's overall optimal threshold.

    This identifies borrower segments where a global threshold performs poorly. Scores are sorted once per category,
    so runs and levels are replaced with numeric surrogate keys and their names are joined back at the end.
    """
    loan_levels = unpivot_categories(
        checkpoint_frame(first_version_per_loan(raw_loans, CATEGORICAL_COLUMNS)),
        "loan_id",
    )
    runs = _with_row_id(optimal_thresholds(scores), "run_no")
    levels = _with_row_id(loan_levels.drop("loan_id").distinct(), "level_no")
    by_loan = join_lookup(
        loan_levels, levels, ["column_name", "category_level"]
    ).groupBy("loan_id")
    with_run = join_lookup(
        filter_usable_scores(scores).select("run_id", "loan_id", LABEL, "score"),
        runs,
        ["run_id"],
    )
    with_levels = join_lookup(
        with_run,
        by_loan.agg(*aliased_columns(levels="collect_list(level_no)")),
        ["loan_id"],
    )
    exploded_scores = checkpoint_frame(
        with_levels.drop("run_id", "loan_id")
    ).selectExpr("*", "explode(levels) AS level_no")
    group_cols = ("run_no", "level_no", "threshold")
    true_positives = f"sum(if({REACHES_THRESHOLD}, pos, 0))"
    agg_exprs = aliased_columns(
        n_rows="sum(pos + neg)",
        positives="sum(pos)",
        roc_auc=ROC_AUC,
        precision=ratio(true_positives, f"sum(if({REACHES_THRESHOLD}, pos + neg, 0))"),
        recall=ratio(true_positives, "sum(pos)"),
    )
    metrics = (
        roc_steps(exploded_scores, group_cols).groupBy(*group_cols).agg(*agg_exprs)
    )
    with_names = metrics.join(runs.drop("threshold"), "run_no").join(levels, "level_no")
    return with_names.select(
        "run_id", "column_name", "category_level", *metrics.drop(*group_cols).columns
    )


def threshold_on_later_scores(scores: DataFrame) -> DataFrame:
    """Tune each run's threshold on the earlier half of its distinct timestamps and evaluate it on the later half.

    In-sample metrics are optimistic; this measures how the threshold performs on unseen data.
    """
    usable_scores = filter_usable_scores(scores).select(
        "run_id", LABEL, "score", "scored_at"
    )
    timestamps = checkpoint_frame(
        usable_scores.select("run_id", "scored_at").distinct()
    )
    ranked = with_window_aggregates(
        timestamps,
        ["run_id"],
        "scored_at",
        [running_sum("place", "1"), group_sum("n_moments", "1")],
    )
    cutoffs = ranked.where("place = (n_moments + 1) div 2").selectExpr(
        "run_id", "scored_at AS cut_at"
    )

    tuning_scores = join_lookup(usable_scores, cutoffs, ["run_id"]).where(
        "scored_at <= cut_at"
    )
    group_cols = ("run_id", "cut_at")
    thresholds = (
        optimal_points(tuning_scores, group_cols)
        .selectExpr("*", "positives - tp AS fn")
        .select(
            *group_cols,
            "threshold",
            *aliased_columns(n_early="positives + negatives", early_f1=F1),
        )
    )
    holdout_scores = join_lookup(usable_scores, thresholds, ["run_id"]).where(
        "scored_at > cut_at"
    )
    return (
        holdout_scores.groupBy(*thresholds.columns)
        .agg(
            *aliased_columns(n_later="count(*)", **confusion_counts(REACHES_THRESHOLD))
        )
        .select(
            *group_cols,
            "n_early",
            "n_later",
            "threshold",
            "early_f1",
            *aliased_columns(**METRICS),
        )
    )


def compare_with_baseline(scores: DataFrame) -> DataFrame:
    """Compare each run with the baseline (the run that scored the most loans) on the loans both scored.

    Scores are deduplicated to the latest per run and loan, and labels always come from the baseline.
    The partition count of all three sorts scales with the input, keeping memory per task roughly constant.
    """
    spark = scores.sparkSession
    n_rows = scores.count()
    num_partitions = get_num_partitions(spark, n_rows)
    keyed_scores = filter_usable_scores(scores).where("loan_id IS NOT NULL")
    latest = latest_per_key_high_cardinality(
        keyed_scores,
        ["loan_id", "run_id"],
        ["scored_at", "score", LABEL],
        num_partitions,
    )
    latest = checkpoint_frame(latest.drop("scored_at"))
    largest_run = (
        latest.groupBy("run_id")
        .count()
        .orderBy(["count", "run_id"], ascending=[False, True])
        .first()
    )
    baseline_id = f"string({literal(largest_run.run_id if largest_run else None)})"

    is_correct = f"int({ABOVE_DEFAULT}) = {LABEL}"
    baseline = latest.where(f"run_id = {baseline_id}").select(
        "loan_id",
        LABEL,
        *aliased_columns(baseline_score="score", baseline_right=is_correct),
    )
    challengers = latest.where(f"run_id <> {baseline_id}").drop(LABEL)
    paired_scores = checkpoint_frame(
        join_lookup(challengers, baseline, ["loan_id"], tasks=num_partitions)
    )
    stacked_scores = paired_scores.selectExpr(
        "run_id",
        LABEL,
        "stack(2, false, score, true, baseline_score) AS (is_baseline, score)",
    )
    auc_by_run = (
        roc_auc(
            stacked_scores,
            ["run_id", "is_baseline"],
            get_num_partitions(spark, 2 * n_rows),
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                baseline_run_id=baseline_id,
                n_shared="max(positives + negatives)",
                positives="max(positives)",
                roc_auc="max(if(is_baseline, NULL, roc_auc))",
                baseline_roc_auc="max(if(is_baseline, roc_auc, NULL))",
            )
        )
    )
    disagreements = paired_scores.groupBy("run_id").agg(
        *aliased_columns(
            only_run_right=f"count_if({is_correct} AND NOT baseline_right)",
            only_baseline_right=f"count_if(baseline_right AND NOT {is_correct})",
        )
    )
    return auc_by_run.join(disagreements, "run_id")


def _with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id, checkpointing the result so the ids stay stable."""
    return checkpoint_frame(
        df.selectExpr("*", f"monotonically_increasing_id() AS {id_col}")
    )
