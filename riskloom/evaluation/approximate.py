"""Approximate ROC metrics with guaranteed error bounds, computed in two scans without shuffling score rows.

The first scan computes approximate quantiles of each run's scores. The second computes exact label counts per bin,
with one bin for each quantile value and one for each interval between quantiles. Because the bins are rank-based,
the error bounds also hold for scores that are tied or concentrated in a very narrow range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.evaluation.roc import (
    HAS_BOTH_LABELS,
    LABEL_COUNTS,
    LABEL_TOTALS,
    ROC_AUC,
    steps_to_roc_points,
    best_points,
    binned_steps,
    filter_usable_scores,
)
from riskloom.functions.sql import is_one_of, literal, aliased_columns
from riskloom.operators.ordered import with_bucket_index
from riskloom.operators.skew import join_lookup
from riskloom.schema import LABEL


def estimate_roc_auc(scores: DataFrame, resolution: int = 400) -> DataFrame:
    """Estimate each run's AUC to within 0.75 / `resolution`, with guaranteed lower and upper bounds.

    Pair order is unknown only within a bin of unequal scores; those pairs count as half in the estimate.
    """
    max_error = (
        "try_divide(sum(if(is_mixed, double(pos) * neg, 0)), 2D * sum(pos) * sum(neg))"
    )
    agg_exprs = aliased_columns(**LABEL_TOTALS, roc_auc=ROC_AUC, doubt=max_error)
    bounds = aliased_columns(
        lower_bound="if(doubt > roc_auc, 0D, roc_auc - doubt)",
        upper_bound="if(roc_auc + doubt > 1, 1D, roc_auc + doubt)",
    )
    return (
        _coarse_roc_steps(scores, [1], resolution)
        .groupBy("run_id")
        .agg(*agg_exprs)
        .select("*", *bounds)
        .drop("doubt")
    )


def estimate_optimal_threshold(scores: DataFrame, resolution: int = 400) -> DataFrame:
    """Estimate the optimal threshold for each run with both classes.

    Its Youden's J is within 1.5 / `resolution` of the maximum, and the counts at that threshold are exact.
    """
    optimal = best_points(_coarse_roc_steps(scores, [1], resolution))
    youden_j = "greatest(tp / positives - fp / negatives, 0D) AS youden_j"
    return optimal.selectExpr(
        "run_id", "positives", "negatives", "threshold", "tp", "fp", youden_j
    )


def downsampled_roc_curve(scores: DataFrame, num_steps: int = 100) -> DataFrame:
    """Return at most 2 * `num_steps` + 2 exact ROC points per run.

    Every point on the full curve is within 2 / `num_steps` of a returned point.
    """
    segment_index = f"floor({num_steps} * (tp / positives + fp / negatives))"
    window = "OVER (PARTITION BY run_id ORDER BY score DESC)"
    sampled_steps = (
        _coarse_roc_steps(scores, [0, 1], 2 * num_steps)
        .where(HAS_BOTH_LABELS)
        .selectExpr(
            "*", f"{segment_index} > lag({segment_index}, 1, 0) {window} AS advances"
        )
        .where("advances")
        .selectExpr("*", f"row_number() {window} AS point_no")
    )
    return steps_to_roc_points(sampled_steps).selectExpr(
        "run_id", "int(point_no) AS point_no", "threshold", "tpr", "fpr"
    )


def _coarse_roc_steps(
    scores: DataFrame, labels: Sequence[int], resolution: int
) -> DataFrame:
    """Return a bounded number of ROC steps per run, one at the minimum `score` of each quantile bin.

    A bin of unequal scores holds at most 1.5 / `resolution` of the rows of each class in `labels`:
    1 / `resolution` between adjacent quantiles, plus 0.25 / `resolution` of sketch error at either end.
    """
    usable_scores = filter_usable_scores(scores).select("run_id", LABEL, "score")
    probabilities = literal([step / resolution for step in range(resolution + 1)])
    bin_edges = (
        usable_scores.where(is_one_of(LABEL, labels))
        .groupBy("run_id", LABEL)
        .agg(
            *aliased_columns(
                quantiles=f"percentile_approx(score + 0D, {probabilities}, {8 * resolution})"
            )
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                cuts="sort_array(array_distinct(flatten(collect_list(quantiles))))"
            )
        )
    )
    binned_scores = with_bucket_index(
        join_lookup(usable_scores, bin_edges, ["run_id"], "left"),
        "cuts",
        "score",
        len(labels) * (resolution + 1),
        "reached",
    )
    bin_keys = aliased_columns(
        reached="reached", on_cut="score <=> get(cuts, reached - 1)"
    )
    agg_exprs = aliased_columns(
        **LABEL_COUNTS, is_mixed="min(score) < max(score)", score="min(score)"
    )
    return binned_steps(binned_scores.groupBy("run_id", *bin_keys).agg(*agg_exprs))
