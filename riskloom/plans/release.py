"""Release job: retrain, evaluate the new and saved models on the same test set, and deploy the best."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.evaluation.roc import roc_auc
from riskloom.functions.confusion import F1, confusion_counts
from riskloom.functions.numeric import is_finite
from riskloom.functions.sql import literal, aliased_columns
from riskloom.models.catalogue import IS_TREE_MODEL, load_ensembles, tree_scores
from riskloom.models.persistence import load_model, save_model
from riskloom.operators.examples import Examples
from riskloom.operators.frames import create_local_df
from riskloom.plans.recipes import BOOST, TrainingConfig
from riskloom.plans.training import train
from riskloom.schema import LABEL
from riskloom.tracking.store import RunStore

log = logging.getLogger(__name__)

_EVALUATION_SCHEMA = "candidate string, threshold double, n_test bigint, n_unscored bigint, roc_auc double, f1 double"
_PASS_CONDITION = "roc_auc > 0.5"


def retrain_and_promote(
    examples: Examples,
    saved_models: DataFrame,
    tree_nodes: DataFrame,
    store: RunStore,
    config: TrainingConfig = BOOST,
) -> DataFrame:
    """Train a tree model as candidate 'new', compare it with all saved tree models, and return a verdict for each.

    A candidate passes only if it scores every test row and its ROC AUC exceeds 0.5. The best passing candidate is
    saved as `deployed_model`; ties go to the saved model with the lowest id. That write happens last, so the previous
    deployment remains if the run aborts or no candidate passes. The result is empty if a split is missing a class.
    """
    spark = store.spark
    record = train(examples, config, store)
    if record is None:
        return create_local_df(spark, [], f"{_EVALUATION_SCHEMA}, verdict string")
    run_id = record["run_id"]
    saved_tree_models = saved_models.where(IS_TREE_MODEL)
    scores = tree_scores(
        examples.rows("test"),
        examples.feature_names,
        saved_tree_models,
        tree_nodes,
        [*examples.keys, LABEL],
    )
    saved_metrics = _evaluate_saved_models(
        saved_tree_models,
        store.artifact(run_id, "rival_scores").replace(scores),
        examples.count("test"),
    )
    new_metrics = create_local_df(
        spark, [record | {"candidate": "new", "n_unscored": 0}], _EVALUATION_SCHEMA
    )
    candidates = store.artifact(run_id, "candidates").replace(
        new_metrics.unionByName(saved_metrics, allowMissingColumns=True)
    )

    best = (
        candidates.where(_PASS_CONDITION)
        .orderBy(F.desc("roc_auc"), F.asc_nulls_last("model_id"))
        .first()
    )
    verdict_expr = f"""CASE WHEN candidate = {literal(best and best.candidate)} THEN 'deployed'
                       WHEN {_PASS_CONDITION} THEN 'passed' ELSE 'failed' END"""
    results = candidates.drop("model_id").select(
        "*", *aliased_columns(verdict=verdict_expr)
    )
    verdicts = store.artifact(run_id, "verdicts").replace(results)
    if best is None:
        log.warning("Every candidate failed, so the deployment stays as it was.")
        return verdicts
    if best.model_id is None:
        model = load_model(spark, store.model_path(run_id)).model
    else:
        best_model_row = saved_tree_models.where(
            F.col("model_id") == best.model_id
        ).first()
        [model] = load_ensembles([best_model_row], tree_nodes, examples.feature_names)
    save_model(
        spark,
        f"{store.path}/deployed_model",
        model,
        best.threshold,
        name=best.candidate,
    )
    return verdicts


def _evaluate_saved_models(
    models: DataFrame, scores: DataFrame, n_test: int
) -> DataFrame:
    """Compute test metrics for each saved model, including models with no trees and therefore no `scores`."""
    count_columns = aliased_columns(
        n_scored=f"count_if({is_finite('score')})", **confusion_counts("prediction = 1")
    )
    metrics = (
        scores.groupBy("model_id")
        .agg(*count_columns)
        .join(roc_auc(scores, ["model_id"]), "model_id", "left")
    )
    output_columns = aliased_columns(
        candidate="string(model_id)",
        n_test=f"{n_test}L",
        n_unscored=f"{n_test}L - coalesce(n_scored, 0)",
        roc_auc=f"if(n_scored = {n_test}L, roc_auc, NULL)",
        f1=f"if(n_scored = {n_test}L, {F1}, NULL)",
    )
    return models.join(metrics, "model_id", "left").select(
        "model_id", "threshold", *output_columns
    )
