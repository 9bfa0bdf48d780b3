"""Ranking and calibration metrics: AUC confidence intervals, gains tables and calibration tables."""

from pyspark.sql import DataFrame

from riskloom.evaluation.roc import (
    HAS_BOTH_LABELS,
    LABEL_TOTALS,
    ROC_AUC,
    distinct_steps,
    roc_steps,
    filter_usable_scores,
)
from riskloom.functions.sql import aliased_columns
from riskloom.schema import LABEL

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = "1.959963984540054D"


def auc_intervals(scores: DataFrame) -> DataFrame:
    """Compute AUC, its standard error and 95% confidence interval, and average precision per run with both classes.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). It uses placement values (the fraction of
    the opposite class each row outranks), which come directly from the ROC steps, so no pairwise join is needed.
    It is null unless both classes have at least two rows.
    """
    placements = distinct_steps(scores).selectExpr(
        "*",
        "(fp - neg / 2) / negatives AS pos_place",
        "(tp - pos / 2) / positives AS neg_place",
    )

    def variance_of_mean(count_col: str, value_col: str) -> str:
        squared_deviations = f"sum({count_col} * {value_col} * {value_col}) - pow(sum({count_col} * {value_col}), 2) / sum({count_col})"
        return f"try_divide(greatest({squared_deviations}, 0D), sum({count_col}) * (sum({count_col}) - 1D))"

    agg_exprs = aliased_columns(
        **LABEL_TOTALS,
        roc_auc=ROC_AUC,
        standard_error=f"sqrt({variance_of_mean('pos', 'pos_place')} + {variance_of_mean('neg', 'neg_place')})",
        average_precision="sum(pos * (tp / (tp + fp))) / sum(pos)",
    )
    bounds = aliased_columns(
        lower_95=f"nvl2(standard_error, greatest(roc_auc - {_Z_95} * standard_error, 0D), NULL)",
        upper_95=f"nvl2(standard_error, least(roc_auc + {_Z_95} * standard_error, 1D), NULL)",
    )
    return placements.groupBy("run_id").agg(*agg_exprs).select("*", *bounds)


def gains_table(scores: DataFrame, num_bands: int = 10) -> DataFrame:
    """Build a gains table of `num_bands` equal-frequency bands, highest risk first, for each run with both classes.

    Tied scores all go to the band of the last tied row, so a band may be absent. `captured_share` and
    `declined_good_share` are cumulative through the current band; their maximum difference is the KS statistic.
    """
    band_key = aliased_columns(
        band_no=f"int(({num_bands} * (tp + fp) - 1) div (positives + negatives)) + 1"
    )
    agg_exprs = aliased_columns(
        n_rows="sum(pos + neg)",
        n_defaulted="sum(pos)",
        lowest_score="min(score)",
        highest_score="max(score)",
        default_rate="sum(pos) / sum(pos + neg)",
        lift="sum(pos) / sum(pos + neg) * max(positives + negatives) / max(positives)",
        captured_share="max(tp) / max(positives)",
        declined_good_share="max(fp) / max(negatives)",
    )
    return (
        roc_steps(scores)
        .where(HAS_BOTH_LABELS)
        .groupBy("run_id", *band_key)
        .agg(*agg_exprs)
    )


def calibration_table(scores: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare the mean score with the observed default rate per run and equal-width score band on [0, 1].

    Class weights inflate scores, so a model that ranks well may still overestimate risk several times over. Scores
    below 0 go to band 0, and scores above 1 to band `num_bands` + 1.
    """
    in_range_band = f"least(int(score * {num_bands}) + 1, {num_bands})"
    band_key = aliased_columns(
        band_no=f"CASE WHEN score < 0 THEN 0 WHEN score > 1 THEN {num_bands + 1} ELSE {in_range_band} END"
    )
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        mean_score="avg(score)",
        default_rate=f"avg({LABEL})",
        brier_score=f"avg(pow(score - {LABEL}, 2))",
    )
    return filter_usable_scores(scores).groupBy("run_id", *band_key).agg(*agg_exprs)
