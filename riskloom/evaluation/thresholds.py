"""Exact optimal threshold search for jobs that do not need AUC and can therefore avoid a full sort.

The first scan counts labels in coarse score bins. Ranking a bin's positives first gives an upper bound on its
Youden's J, which prunes most bins. The second scan sorts only the score range that can contain the optimum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.evaluation.roc import (
    HAS_BOTH_LABELS,
    LABEL_COUNTS,
    RUN,
    best_points,
    binned_steps,
    filter_usable_scores,
)
from riskloom.functions.sql import aliased_columns, quoted
from riskloom.operators.ordered import with_window_aggregates, running_sum
from riskloom.operators.skew import join_lookup
from riskloom.schema import LABEL
from riskloom.session import checkpoint_frame

GRID_CELLS = 512

# Well above the floating-point error of J, so rounding never prunes a bin.
_TOLERANCE = "1e-12"


def optimal_points(scores: DataFrame, group_cols: Sequence[str] = RUN) -> DataFrame:
    """Return the label totals and the optimal `threshold` with its `tp` and `fp` for each group with both classes."""
    usable_scores = filter_usable_scores(scores).select(*group_cols, LABEL, "score")
    score_ranges = _candidate_score_ranges(usable_scores, group_cols)
    candidates = join_lookup(usable_scores, score_ranges, group_cols).where(
        "score BETWEEN lowest AND highest"
    )
    counts = candidates.groupBy(
        *score_ranges.drop("lowest", "highest").columns, "score"
    ).agg(*aliased_columns(**LABEL_COUNTS))
    window_aggs = [running_sum("tp_within", "pos"), running_sum("fp_within", "neg")]
    steps = with_window_aggregates(
        checkpoint_frame(counts), group_cols, "score", window_aggs, descending=True
    )
    return best_points(
        steps.select(
            "*", *aliased_columns(tp="tp_above + tp_within", fp="fp_above + fp_within")
        ),
        group_cols,
    )


def optimal_thresholds(scores: DataFrame) -> DataFrame:
    """Return the optimal `threshold` for each run with both classes."""
    return optimal_points(scores).select("run_id", "threshold")


def _candidate_score_ranges(
    usable_scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's candidate range (`lowest` to `highest`), label totals and counts above that range."""
    bin_key = aliased_columns(
        cell=f"int(least(greatest(score, 0D), 1D) * {GRID_CELLS})"
    )
    bins = usable_scores.groupBy(*group_cols, *bin_key).agg(
        *aliased_columns(**LABEL_COUNTS, highest="max(score)", score="min(score)")
    )
    j_bounds = aliased_columns(
        reached=f"max(tp / positives - fp / negatives) OVER (PARTITION BY {', '.join(map(quoted, group_cols))})",
        possible="tp / positives - (fp - neg) / negatives",
    )
    range_aggs = aliased_columns(
        lowest="min(score)",
        highest="max(highest)",
        tp_above="min(tp - pos)",
        fp_above="min(fp - neg)",
    )
    return (
        binned_steps(bins, group_cols)
        .where(HAS_BOTH_LABELS)
        .select("*", *j_bounds)
        .where(f"pos > 0 AND possible + {_TOLERANCE} >= reached")
        .groupBy(*group_cols, "positives", "negatives")
        .agg(*range_aggs)
    )
