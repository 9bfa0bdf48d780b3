"""Per-run classification reports: confusion matrices, per-class metrics, threshold sweeps and log loss."""

from pyspark.sql import DataFrame

from riskloom.evaluation.roc import filter_usable_scores
from riskloom.evaluation.thresholds import optimal_points, optimal_thresholds
from riskloom.functions import confusion
from riskloom.functions.confusion import (
    ABOVE_DEFAULT,
    DEFAULT_THRESHOLD,
    REACHES_THRESHOLD,
    confusion_counts,
    predicts_default,
)
from riskloom.functions.numeric import is_finite, ratio
from riskloom.functions.sql import array_of, literal, aliased_columns
from riskloom.operators.skew import join_lookup
from riskloom.operators.weights import FIXED_WEIGHTS, class_weight_expr
from riskloom.schema import HAS_LABEL, LABEL

_MIN_LIKELIHOOD = "1e-15"
_LIKELIHOOD = f"if({LABEL} = 1, score, 1 - score)"
ROW_LOG_LOSS = f"-ln(least(greatest({_LIKELIHOOD}, {_MIN_LIKELIHOOD}), 1D))"
BALANCED_LOG_LOSS = " + ".join(
    f"avg(if({LABEL} = {label}, {ROW_LOG_LOSS}, NULL)) / 2" for label in (0, 1)
)


def confusion_matrices(scores: DataFrame) -> DataFrame:
    """Return each run's confusion matrix under the 'default' rule and, if it has both classes, the 'optimal' rule."""
    columns = ("run_id", "positives", "negatives", "tp", "fp")
    default_counts = _default_rule_counts(scores).selectExpr(
        "*", "tp + fn AS positives", "fp + tn AS negatives"
    )
    counts_by_rule = default_counts.selectExpr(
        *columns, f"{DEFAULT_THRESHOLD}D AS threshold", "'default' AS decision_rule"
    ).union(optimal_points(scores).selectExpr(*columns, "threshold", "'optimal'"))
    return _matrix_cells(counts_by_rule)


def confusion_matrix(scores: DataFrame, threshold: float | None) -> DataFrame:
    """Return each run's four confusion matrix cells at `threshold`, or under the default rule if it is None."""
    rule_cols = aliased_columns(
        positives="tp + fn",
        negatives="fp + tn",
        threshold=literal(DEFAULT_THRESHOLD if threshold is None else threshold),
        decision_rule=literal("default" if threshold is None else "optimal"),
    )
    counts = (
        filter_usable_scores(scores)
        .groupBy("run_id")
        .agg(*aliased_columns(**confusion_counts(predicts_default(threshold))))
    )
    return _matrix_cells(counts.select("*", *rule_cols))


def class_report(scores: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each run under the default rule.

    The report has one row per class, plus the macro and weighted averages.
    """
    negative_metrics = {
        "precision": ratio("tn", "tn + fn"),
        "recall": ratio("tn", "tn + fp"),
        "f1": ratio("2 * tn", "2 * tn + fp + fn"),
    }
    positive_metrics = {name: confusion.METRICS[name] for name in negative_metrics}
    # Each report row is a weighted mean of the per-class metrics: (class 0 weight, class 1 weight, support).
    row_specs = {
        "0": ("1", "0", "tn + fp"),
        "1": ("0", "1", "tp + fn"),
        "macro avg": ("1", "1", "tp + fp + fn + tn"),
        "weighted avg": ("(tn + fp)", "(tp + fn)", "tp + fp + fn + tn"),
    }
    weight_structs = array_of(
        f"struct('{name}' AS class_name, bigint({neg_weight}) AS zero, bigint({pos_weight}) AS one, {support} AS support)"
        for name, (neg_weight, pos_weight, support) in row_specs.items()
    )
    means = {
        name: f"(zero * {negative_metrics[name]} + one * {positive_metrics[name]}) / (zero + one)"
        for name in negative_metrics
    }
    counts = _default_rule_counts(scores)
    return counts.selectExpr("*", f"inline({weight_structs})").select(
        "run_id", "class_name", *aliased_columns(**means), "support"
    )


def threshold_decisions(scores: DataFrame) -> DataFrame:
    """Return every finite score, labelled or not, with its run's optimal threshold, its prediction and its outcome."""
    finite_scores = scores.where(is_finite("score")).select(
        "run_id", "loan_id", LABEL, "score"
    )
    outcome = f"if({HAS_LABEL}, get(array('tn', 'fn', 'fp', 'tp'), 2 * prediction + {LABEL}), NULL)"
    with_threshold = join_lookup(
        finite_scores, optimal_thresholds(scores), ["run_id"], "left"
    )
    return with_threshold.select(
        "*", *aliased_columns(prediction=f"int({REACHES_THRESHOLD})", outcome=outcome)
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute confusion counts and derived metrics for each run at thresholds from 0% to 100%.

    Each row is counted once, at the highest threshold it meets, so a task shuffles at most 102 bins per run.
    """
    # Multiplying by 100 introduces rounding error, so check the nearest percentage against the actual threshold.
    nearest_pct = "int(rint(least(greatest(score, 0D), 1D) * 100))"
    histograms = (
        filter_usable_scores(scores)
        .groupBy(
            "run_id",
            *aliased_columns(
                reached=f"{nearest_pct} - int(score < {nearest_pct} / 100D)"
            ),
        )
        .agg(
            *aliased_columns(
                counts=f"struct(count_if({LABEL} = 1) AS pos, count_if({LABEL} = 0) AS neg)"
            )
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                cells="map_from_entries(collect_list(struct(reached, counts)))",
                positives="sum(counts.pos)",
                negatives="sum(counts.neg)",
            )
        )
    )
    grid = "posexplode(transform(sequence(0, 100), step -> try_element_at(cells, step))) AS (threshold_pct, cell)"
    window = "OVER (PARTITION BY run_id ORDER BY threshold_pct DESC)"
    cumulative_counts = aliased_columns(
        tp=f"sum(coalesce(cell.pos, 0)) {window}",
        fp=f"sum(coalesce(cell.neg, 0)) {window}",
    )
    rates = aliased_columns(
        precision=confusion.PRECISION,
        recall=confusion.RECALL,
        fpr=confusion.FALSE_POSITIVE_RATE,
        f1=confusion.F1,
    )
    return (
        histograms.selectExpr("run_id", "positives", "negatives", grid)
        .select("*", *cumulative_counts)
        .selectExpr(
            "run_id",
            "threshold_pct",
            "tp",
            "fp",
            "positives - tp AS fn",
            "negatives - fp AS tn",
        )
        .select("*", *rates)
    )


def log_losses(scores: DataFrame) -> DataFrame:
    """Compute each run's mean log loss: unweighted, class-balanced and with fixed class weights.

    Likelihoods are clipped so that fully confident wrong predictions have a finite loss.
    """
    losses = filter_usable_scores(scores).select(
        "*",
        *aliased_columns(loss=ROW_LOG_LOSS, weight=class_weight_expr(FIXED_WEIGHTS)),
    )
    return losses.groupBy("run_id").agg(
        *aliased_columns(
            n_rows="count(*)",
            log_loss="avg(loss)",
            balanced_log_loss=BALANCED_LOG_LOSS,
            weighted_log_loss="sum(weight * loss) / sum(weight)",
            n_limited=f"count_if({_LIKELIHOOD} NOT BETWEEN {_MIN_LIKELIHOOD} AND 1)",
        )
    )


def _matrix_cells(counts_by_rule: DataFrame) -> DataFrame:
    cells = "stack(4, 1, 1, tp, 1, 0, positives - tp, 0, 1, fp, 0, 0, negatives - fp) AS (actual, predicted, n_rows)"
    class_fraction = (
        "try_divide(n_rows, if(actual = 1, positives, negatives)) AS actual_share"
    )
    return counts_by_rule.selectExpr("*", cells).selectExpr(
        "run_id",
        "decision_rule",
        "actual",
        "predicted",
        "threshold",
        "n_rows",
        class_fraction,
    )


def _default_rule_counts(scores: DataFrame) -> DataFrame:
    return (
        filter_usable_scores(scores)
        .groupBy("run_id")
        .agg(*aliased_columns(**confusion_counts(ABOVE_DEFAULT)))
    )
