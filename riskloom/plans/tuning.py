"""Hyperparameter search, cross-validation and learning curves. Every trial is logged as a run."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product
from math import hypot
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.evaluation.reports import ROW_LOG_LOSS
from riskloom.evaluation.roc import optimal_threshold_metrics, roc_auc
from riskloom.functions.numeric import log_loss_of_margin, sigmoid
from riskloom.functions.sql import literal, aliased_columns
from riskloom.models.boosting import GradientBoosting
from riskloom.models.forest import RandomForest
from riskloom.models.linear import log_odds
from riskloom.models.logistic import LogisticRegression, fit_together
from riskloom.models.persistence import save_model
from riskloom.operators.examples import Examples
from riskloom.operators.frames import create_local_df
from riskloom.operators.splitting import stratified_folds
from riskloom.schema import LABEL
from riskloom.session import checkpoint_frame, run_concurrently
from riskloom.tracking.store import Run, RunStore

PENALTY_EXPONENTS = range(-5, 1)
POSITIVE_WEIGHTS = (1, 7)

TREE_CANDIDATES = (
    RandomForest(),
    RandomForest(trees=20, depth=6, feature_share=0.5),
    GradientBoosting(),
    GradientBoosting(depth=2, learning_rate=0.2),
    GradientBoosting(
        rounds=60, depth=3, learning_rate=0.3, row_share=0.8, feature_share=0.8
    ),
)
ENSEMBLE_SIZE_FRACTIONS = (0.25, 0.5, 1.0)

_PENALTY_SCHEMA = "c_exponent int, positive_weight int, weight_norm double, roc_auc double, log_loss double, is_best boolean"
_TRIAL_SCHEMA = (
    "trial_no int, model_kind string, trees int, depth int, learning_rate double, row_share double, "
    "feature_share double, validation_roc_auc double, threshold double, is_best boolean, test_roc_auc double"
)
_CURVE_SCHEMA = "round_no int, train_loss double, balanced_train_loss double, test_loss double, test_roc_auc double"


def search_penalty(examples: Examples, store: RunStore) -> DataFrame:
    """Grid search logistic regression over regularisation strength and class weight, reporting test AUC and log loss.

    All models are fitted in shared passes over the data. Ties go to stronger regularisation, then the lower weight.
    """
    examples = examples.complete()
    if not examples.has_both_labels("train", "test"):
        return create_local_df(store.spark, [], _PENALTY_SCHEMA)
    grid = list(product(PENALTY_EXPONENTS, POSITIVE_WEIGHTS))
    estimators = [
        LogisticRegression(c=10.0**exponent, positive_weight=weight)
        for exponent, weight in grid
    ]
    runs = [Run("logit", "logit_penalty_search") for _ in estimators]
    fits = fit_together(examples.rows("train"), examples.feature_names, estimators)

    trials_expr = f"posexplode({literal(fit.model.coefficients for fit in fits)}) AS (trial, coefficients)"
    score_columns = aliased_columns(
        margin=log_odds("coefficients", examples.width), score=sigmoid("margin")
    )
    scores = checkpoint_frame(
        examples.rows("test")
        .selectExpr(LABEL, "features", trials_expr)
        .select(LABEL, "trial", *score_columns)
    )
    aucs = _collect_aucs(scores, "trial")
    losses = _collect_means(scores, "trial", log_loss_of_margin("margin", LABEL))
    best_trial = max(range(len(grid)), key=aucs.get)
    for trial, (run, estimator, fit) in enumerate(zip(runs, estimators, fits)):
        store.log(
            run,
            asdict(estimator) | fit.details,
            {"roc_auc": aucs[trial], "log_loss": losses[trial]},
        )
    rows = [
        (*grid[i], hypot(*fit.model.weights), aucs[i], losses[i], i == best_trial)
        for i, fit in enumerate(fits)
    ]
    return create_local_df(store.spark, rows, _PENALTY_SCHEMA)


def cross_validate(
    examples: Examples,
    store: RunStore,
    estimator: LogisticRegression = LogisticRegression(),
    n_folds: int = 5,
) -> DataFrame:
    """Return the out-of-fold score and fold AUC for each complete train row. The test split is not used.

    All fold models are fitted in shared passes over the data. The result is empty unless every fold has both classes.
    """
    examples = examples.complete()
    train_df = examples.rows("train")
    output_columns = (*examples.keys, LABEL)
    if min(examples.label_counts("train")[label] for label in (0, 1)) < n_folds:
        return train_df.limit(0).select(
            *output_columns,
            *aliased_columns(fold_no="0", score="0D", fold_roc_auc="0D"),
        )
    run = Run("logit", "logit_cross_validation")
    fold_numbers = range(1, n_folds + 1)
    train_df = stratified_folds(train_df, examples.keys, n_folds)
    fits = fit_together(
        train_df,
        examples.feature_names,
        [replace(estimator, held_out_fold=fold) for fold in fold_numbers],
    )

    coefficients_expr = f"element_at({literal(fit.model.coefficients for fit in fits)}, fold_no) AS coefficients"
    score_expr = f"{sigmoid(log_odds('coefficients', examples.width))} AS score"
    scored = train_df.selectExpr("*", coefficients_expr).selectExpr(
        *output_columns, "fold_no", score_expr
    )
    scores = store.artifact(run.run_id, "scores").replace(scored)
    aucs = _collect_aucs(scores, "fold_no")
    metrics = {f"fold_{fold}_roc_auc": aucs[fold] for fold in fold_numbers}
    store.log(
        run,
        asdict(estimator) | {"folds": n_folds},
        metrics | {"mean_roc_auc": fmean(aucs.values())},
    )
    return scores.select(
        "*",
        *aliased_columns(
            fold_roc_auc=f"element_at({literal(metrics.values())}, fold_no)"
        ),
    )


def search_trees(
    examples: Examples,
    store: RunStore,
    candidates: Sequence[RandomForest | GradientBoosting] = TREE_CANDIDATES,
) -> DataFrame:
    """Evaluate tree models on a validation split, save the best as `best_model`, and test only that model.

    Any prefix of an ensemble is a valid ensemble, so each candidate is fitted once and evaluated at several sizes.
    """
    examples = examples.with_validation_split()
    if not examples.has_both_labels("train", "validation", "test"):
        return create_local_df(store.spark, [], _TRIAL_SCHEMA)
    trials, staged_scores = [], []
    for candidate, fit in zip(
        candidates,
        run_concurrently(
            store.spark, lambda estimator: estimator.fit(examples), candidates
        ),
    ):
        sizes = sorted(
            {
                max(1, int(fraction * fit.model.size))
                for fraction in ENSEMBLE_SIZE_FRACTIONS
            }
        )
        trials += [(candidate, fit.model.first_trees(size)) for size in sizes]
        staged_scores.append(fit.model.staged_scores(sizes))

    validation_results = sorted(
        optimal_threshold_metrics(
            _explode_trial_scores(examples.rows("validation"), staged_scores), ["trial"]
        ).collect()
    )
    best = max(validation_results, key=lambda result: result.roc_auc)
    _, best_model = trials[best.trial]
    save_model(store.spark, f"{store.path}/best_model", best_model, best.threshold)
    [test_roc_auc] = _collect_aucs(
        _explode_trial_scores(examples.rows("test"), [F.array(best_model.score())]),
        "trial",
    ).values()

    rows = []
    for trial_no, ((candidate, model), result) in enumerate(
        zip(trials, validation_results), start=1
    ):
        run = Run(model.kind, f"{model.kind}_trial_{trial_no}")
        params = {
            "learning_rate": None,
            "row_share": 1.0,
            **asdict(candidate),
            "trees": model.size,
        }
        metrics = {
            "validation_roc_auc": result.roc_auc,
            "threshold": result.threshold,
            "test_roc_auc": test_roc_auc if result is best else None,
        }
        store.log(run, params, metrics)
        rows.append(
            {
                "trial_no": trial_no,
                "model_kind": model.kind,
                "is_best": result is best,
                **params,
                **metrics,
            }
        )
        if result is best:
            store.chosen_model().replace(
                {"model_name": run.model_name, "run_id": run.run_id, **rows[-1]}
            )
    return create_local_df(store.spark, rows, _TRIAL_SCHEMA)


def compute_learning_curve(
    examples: Examples,
    store: RunStore,
    estimator: GradientBoosting = GradientBoosting(),
) -> DataFrame:
    """Compute the ensemble's train losses, test loss and test AUC after each boosting round."""
    if not examples.has_both_labels("train", "test"):
        return create_local_df(store.spark, [], _CURVE_SCHEMA)
    run = Run("boost", "boost_learning_curve")
    fit = estimator.fit(examples)
    n_trees = fit.model.size
    scores = _explode_trial_scores(
        examples.rows("test"), [fit.model.staged_scores(range(1, n_trees + 1))]
    )
    aucs = _collect_aucs(scores, "trial")
    test_losses = _collect_means(scores, "trial", ROW_LOG_LOSS)
    losses = [
        fit.losses[trial]._replace(watched_loss=test_losses[trial])
        for trial in range(n_trees)
    ]
    store.log(run, asdict(estimator), {"roc_auc": aucs[n_trees - 1]}, losses)
    return create_local_df(
        store.spark,
        [(*loss, aucs[trial]) for trial, loss in enumerate(losses)],
        _CURVE_SCHEMA,
    )


def _explode_trial_scores(df: DataFrame, score_arrays: Sequence[Column]) -> DataFrame:
    """Concatenate and checkpoint `score_arrays`, then explode to one labelled row per score, indexed by `trial`."""
    checkpointed = checkpoint_frame(
        df.select(LABEL, F.concat(*score_arrays).alias("scores"))
    )
    return checkpointed.selectExpr(LABEL, "posexplode(scores) AS (trial, score)")


def _collect_aucs(scores: DataFrame, group_column: str) -> dict[int, float]:
    return dict(
        roc_auc(scores, [group_column]).select(group_column, "roc_auc").collect()
    )


def _collect_means(
    scores: DataFrame, group_column: str, value_expr: str
) -> dict[int, float]:
    return dict(
        scores.groupBy(group_column)
        .agg(*aliased_columns(mean=f"avg({value_expr})"))
        .collect()
    )
