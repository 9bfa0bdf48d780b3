"""Exact ROC curves, AUC and the threshold that maximises Youden's J.

A curve is a DataFrame of steps. Each step has a `score` and the label counts `pos` and `neg` of the rows it covers.
`tp` and `fp` are the cumulative counts at or above that score; `positives` and `negatives` are the group totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.confusion import METRICS, predicts_default
from riskloom.functions.numeric import is_finite
from riskloom.functions.sql import INFINITY, aliased_columns
from riskloom.operators.ordered import (
    with_window_aggregates,
    with_small_group_aggregates,
    group_sum,
    running_sum,
)
from riskloom.schema import HAS_LABEL, LABEL
from riskloom.session import checkpoint_frame

RUN = ("run_id",)
IS_USABLE = f"{HAS_LABEL} AND {is_finite('score')}"
HAS_BOTH_LABELS = "positives > 0 AND negatives > 0"
BELOW_THRESHOLD = ("positives - tp AS fn", "negatives - fp AS tn")

# Aggregates that merge usable rows into one step.
LABEL_COUNTS = {"pos": f"count_if({LABEL} = 1)", "neg": f"count_if({LABEL} = 0)"}

# Aggregates over the steps of a curve. `neg * tp` counts concordant pairs and `pos * fp` counts discordant pairs.
# Ties appear in both and cancel out, whether or not they have been merged into one step.
LABEL_TOTALS = {"positives": "sum(pos)", "negatives": "sum(neg)"}
_PAIRS = "double(sum(pos)) * sum(neg)"
ROC_AUC = (
    f"try_divide({_PAIRS} + sum(neg * double(tp) - pos * double(fp)), 2 * {_PAIRS})"
)

# J * positives * negatives is an integer, so ties in J compare exactly. Use decimals as it may overflow 64 bits.
_SCALED_J = "tp::decimal(18) * negatives::decimal(18) - fp::decimal(18) * positives::decimal(18)"

_CUMULATIVE = (
    running_sum("tp", "pos"),
    running_sum("fp", "neg"),
    group_sum("positives", "pos"),
    group_sum("negatives", "neg"),
)


def filter_usable_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score."""
    return scores.where(IS_USABLE)


def roc_steps(
    scores: DataFrame,
    group_cols: Sequence[str] = RUN,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute each group's ROC steps in one shuffle. `scores` should be a table scan or a checkpointed DataFrame.

    Very frequent scores are pre-aggregated into one step each. Other rows remain individual steps: most scores are
    distinct, so aggregating them would add a shuffle without removing many rows.
    """
    row_counts = filter_usable_scores(scores).selectExpr(
        *group_cols, "score", f"{LABEL} AS pos", f"1 - {LABEL} AS neg"
    )
    return with_window_aggregates(
        row_counts,
        group_cols,
        "score",
        _CUMULATIVE,
        descending=True,
        merge_ties=True,
        tasks=num_partitions,
    )


def distinct_steps(scores: DataFrame, max_run_size: int | None = None) -> DataFrame:
    """Return one ROC step per distinct score for each run with both classes, numbered from 1 by `point_no`."""
    counts = (
        filter_usable_scores(scores)
        .groupBy(*RUN, "score")
        .agg(*aliased_columns(**LABEL_COUNTS))
    )
    window_aggs = [*_CUMULATIVE, running_sum("point_no", "1")]
    steps = with_window_aggregates(
        checkpoint_frame(counts),
        RUN,
        "score",
        window_aggs,
        descending=True,
        largest_group=max_run_size,
    )
    return steps.where(HAS_BOTH_LABELS)


def binned_steps(bins: DataFrame, group_cols: Sequence[str] = RUN) -> DataFrame:
    """Compute ROC steps from a bounded number of `bins` per group, each with `score`, `pos` and `neg`."""
    return with_small_group_aggregates(bins, group_cols, "score DESC", _CUMULATIVE)


def roc_auc(
    scores: DataFrame,
    group_cols: Sequence[str] = RUN,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute ROC AUC per group, counting ties as half. The AUC is null if either class is missing."""
    return (
        roc_steps(scores, group_cols, num_partitions)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**LABEL_TOTALS, roc_auc=ROC_AUC))
    )


def best_points(steps: DataFrame, group_cols: Sequence[str] = RUN) -> DataFrame:
    """Return the label totals and the optimal `threshold` with its `tp` and `fp` for each curve with both classes.

    Ties in J are broken by highest score, so the threshold is always the score of a positive row. If no J exceeds 0,
    the threshold is infinite and no row is predicted positive.
    """
    return _aggregate_best_point(
        steps.where(f"pos > 0 AND {HAS_BOTH_LABELS}"), group_cols
    )


def optimal_threshold_metrics(
    scores: DataFrame, group_cols: Sequence[str] = RUN
) -> DataFrame:
    """Compute each group's AUC, optimal threshold and metrics at that threshold; null if either class is missing."""
    counts = _aggregate_best_point(
        roc_steps(scores, group_cols), group_cols, roc_auc=ROC_AUC
    ).selectExpr("*", *BELOW_THRESHOLD)
    metric_exprs = {"threshold": "threshold", "roc_auc": "roc_auc", **METRICS}
    guarded_exprs = {
        name: f"if({HAS_BOTH_LABELS}, {expr}, NULL)"
        for name, expr in metric_exprs.items()
    }
    return counts.select(
        *group_cols, "positives", "negatives", *aliased_columns(**guarded_exprs)
    )


def metrics_at(
    scores: DataFrame, threshold: float | None = None, group_cols: Sequence[str] = RUN
) -> DataFrame:
    """Compute each group's AUC and its metrics at `threshold`, or under the default rule if it is None."""
    predicate = predicts_default(threshold)
    agg_exprs = aliased_columns(
        **LABEL_TOTALS,
        roc_auc=ROC_AUC,
        tp=f"sum(if({predicate}, pos, 0))",
        fp=f"sum(if({predicate}, neg, 0))",
    )
    counts = (
        roc_steps(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .selectExpr("*", *BELOW_THRESHOLD)
    )
    return counts.select(
        *group_cols, "positives", "negatives", "roc_auc", *aliased_columns(**METRICS)
    )


def roc_points(scores: DataFrame, max_run_size: int | None = None) -> DataFrame:
    """Return the full ROC curve for each run with both classes.

    Point 0 has an infinite threshold and is followed by one point per distinct score.
    """
    return steps_to_roc_points(distinct_steps(scores, max_run_size))


def steps_to_roc_points(steps: DataFrame) -> DataFrame:
    """Convert steps numbered from 1 by `point_no` to ROC points with TPR and FPR, prepending the origin."""
    origin = f"struct(0L AS point_no, {INFINITY} AS threshold, 0L AS tp, 0L AS fp)"
    point = "struct(bigint(point_no) AS point_no, score AS threshold, tp, fp)"
    points = f"inline(if(point_no = 1, array({origin}, {point}), array({point})))"
    return steps.selectExpr("run_id", "positives", "negatives", points).selectExpr(
        "run_id",
        "point_no",
        "threshold",
        "tp",
        "fp",
        "tp / positives AS tpr",
        "fp / negatives AS fpr",
    )


def _aggregate_best_point(
    steps: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    best_point = f"max(if(pos > 0, struct({_SCALED_J} AS j, score, tp, fp), NULL))"
    agg_exprs = aliased_columns(
        positives="max(positives)",
        negatives="max(negatives)",
        best=best_point,
        **extra_aggs,
    )
    best_point_cols = aliased_columns(
        threshold=f"if(best.j > 0, best.score, {INFINITY})",
        tp="if(best.j > 0, best.tp, 0)",
        fp="if(best.j > 0, best.fp, 0)",
    )
    return (
        steps.groupBy(*group_cols)
        .agg(*agg_exprs)
        .select("*", *best_point_cols)
        .drop("best")
    )
