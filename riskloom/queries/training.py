"""Model training jobs. Each logs its runs, models and records to a `RunStore` in the output directory."""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.sql import literal, aliased_columns
from riskloom.models.base import FitResult
from riskloom.models.persistence import save_model
from riskloom.models.trees import NODE_COLUMNS
from riskloom.operators.examples import Examples
from riskloom.operators.frames import create_local_df
from riskloom.plans import recipes, tuning
from riskloom.plans.comparison import best_model_from_files, compare_models
from riskloom.plans.preprocessing import read_examples
from riskloom.plans.release import retrain_and_promote
from riskloom.plans.training import run_artifacts, run_results, train
from riskloom.session import resolve_output_dir
from riskloom.sources.tables import read_table, table_path
from riskloom.tracking.store import Run, RunStore

_PREDICTION_SCHEMA = "defaulted int, score double, prediction int"
_METRICS_SCHEMA = (
    "roc_auc double, accuracy double, precision double, recall double, f1 double"
)
_DEFAULT_RULE_SCHEMA = f"row_no bigint, {_PREDICTION_SCHEMA}, {_METRICS_SCHEMA}"
_THRESHOLD_RESULT_SCHEMA = (
    f"row_no bigint, {_PREDICTION_SCHEMA}, threshold double, {_METRICS_SCHEMA}"
)


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-weighted logistic regression and evaluate it on the test set with the default decision rule."""
    return _train_and_get_results(
        spark, data_dir, output_dir, recipes.LOGIT, _DEFAULT_RULE_SCHEMA
    )


def train_linear_discriminant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an LDA model with fixed priors and evaluate it on the test set with the default decision rule."""
    return _train_and_get_results(
        spark, data_dir, output_dir, recipes.DISCRIMINANT, _DEFAULT_RULE_SCHEMA
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-balanced random forest and evaluate its test scores at their optimal threshold."""
    return _train_and_get_results(
        spark, data_dir, output_dir, recipes.FOREST, _THRESHOLD_RESULT_SCHEMA
    )


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 class-balanced gradient-boosted trees and evaluate their test scores at the optimal threshold."""
    return _train_and_get_results(
        spark, data_dir, output_dir, recipes.BOOST, _THRESHOLD_RESULT_SCHEMA
    )


def train_early_stopped_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees with early stopping on test loss, and evaluate the best round at the optimal threshold."""
    return _train_and_get_results(
        spark,
        data_dir,
        output_dir,
        recipes.EARLY_BOOST,
        f"{_THRESHOLD_RESULT_SCHEMA}, best_round int",
    )


def train_boosting_with_smote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the training set with SMOTE, then fit and evaluate boosted trees."""
    return _train_and_get_results(
        spark,
        data_dir,
        output_dir,
        recipes.OVERSAMPLED_BOOST,
        f"{_THRESHOLD_RESULT_SCHEMA}, n_synthetic bigint",
    )


def train_with_validation_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees, using a validation split for early stopping and threshold selection to avoid leakage."""
    schema = f"row_no bigint, split string, {_PREDICTION_SCHEMA}, best_round int, threshold double, roc_auc double, f1 double"
    return _train_and_get_results(
        spark, data_dir, output_dir, recipes.VALIDATED_BOOST, schema
    ).withColumnRenamed("split", "held_as")


def train_and_compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all five models on the same complete rows, rank them by test AUC and record the best."""
    ranking = compare_models(
        read_examples(spark, data_dir), _create_run_store(spark, output_dir)
    )
    schema = f"model_name string, n_train bigint, n_test bigint, threshold double, {_METRICS_SCHEMA}"
    return create_local_df(spark, ranking, f"{schema}, model_rank int, is_best boolean")


def training_run_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all five models and return each run's saved ROC curve and confusion matrix."""
    store = _create_run_store(spark, output_dir)
    artifact_dfs = [
        run_artifacts(store, record)
        for record in compare_models(read_examples(spark, data_dir), store)
    ]
    schema = """model_name string, point_no bigint, threshold double, tpr double, fpr double,
        positives bigint, negatives bigint, roc_auc double, decision_rule string, decision_threshold double,
        true_positives bigint, false_positives bigint, false_negatives bigint, true_negatives bigint"""
    return _conform_to_schema(
        spark, reduce(DataFrame.union, artifact_dfs) if artifact_dfs else None, schema
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the boosted model, evaluate it alongside all saved tree models, and promote the best passing model."""
    models_df = read_table(spark, data_dir, "saved_models")
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    return retrain_and_promote(
        read_examples(spark, data_dir),
        models_df,
        nodes_df,
        _create_run_store(spark, output_dir),
    )


def dataset_to_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train five models from raw CSV files and return the best model's test scores."""
    results_df = best_model_from_files(
        spark,
        table_path(data_dir, "dataset_lines"),
        resolve_output_dir(spark, output_dir),
    )
    schema = f"file_name string, line_no bigint, loan_id bigint, {_PREDICTION_SCHEMA}"
    return _conform_to_schema(
        spark,
        results_df,
        f"{schema}, model_name string, threshold double, roc_auc double",
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression, and return its coefficients and final objective value."""
    examples = read_examples(spark, data_dir, ["train"]).complete()
    schema = "term string, coefficient double, n_rows bigint, objective double, iterations int"
    if not examples.has_both_labels("train"):
        return create_local_df(spark, [], schema)
    fit, terms_df = _fit_and_save(
        examples, recipes.LOGIT, _create_run_store(spark, output_dir)
    )
    solver_stats = {
        name: literal(fit.details[name]) for name in ("objective", "iterations")
    }
    return _conform_to_schema(
        spark,
        terms_df.select(
            "*",
            *aliased_columns(n_rows=literal(examples.count("train")), **solver_stats),
        ),
        schema,
    )


def discriminant_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an LDA model, and return its coefficients and per-class feature means."""
    examples = read_examples(spark, data_dir, ["train"]).complete()
    rows = []
    if examples.has_both_labels("train") and examples.count("train") >= 3:
        fit, _ = _fit_and_save(
            examples, recipes.DISCRIMINANT, _create_run_store(spark, output_dir)
        )
        rows += zip(
            examples.feature_names,
            fit.model.weights,
            fit.details["mean_0"],
            fit.details["mean_1"],
        )
        rows += [("intercept", fit.model.intercept, None, None)]
    return create_local_df(
        spark, rows, "term string, coefficient double, mean_0 double, mean_1 double"
    )


def forest_model_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest and save its trees as a portable node table for inspection and scoring."""
    examples = read_examples(spark, data_dir, ["train"])
    if not examples.has_both_labels("train"):
        return create_local_df(spark, [], NODE_COLUMNS)
    return _fit_and_save(
        examples, recipes.FOREST, _create_run_store(spark, output_dir)
    )[1]


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute training and test loss per boosting round to show where overfitting begins."""
    return tuning.compute_learning_curve(
        read_examples(spark, data_dir),
        _create_run_store(spark, output_dir),
        recipes.BOOST.estimator,
    )


def logistic_penalty_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search six penalty strengths and two class weights for logistic regression, and flag the best."""
    return tuning.search_penalty(
        read_examples(spark, data_dir), _create_run_store(spark, output_dir)
    )


def cross_validate_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate logistic regression with stratified five-fold cross-validation on the training set only."""
    return tuning.cross_validate(
        read_examples(spark, data_dir, ["train"]), _create_run_store(spark, output_dir)
    )


def tree_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the tree models' depth, size, sampling and learning rate on a validation split, and keep the best."""
    return tuning.search_trees(
        read_examples(spark, data_dir), _create_run_store(spark, output_dir)
    )


def _create_run_store(spark: SparkSession, output_dir: str | None) -> RunStore:
    return RunStore(spark, resolve_output_dir(spark, output_dir))


def _train_and_get_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    recipe: recipes.TrainingConfig,
    columns: str,
) -> DataFrame:
    store = _create_run_store(spark, output_dir)
    record = train(read_examples(spark, data_dir), recipe, store)
    return _conform_to_schema(
        spark, run_results(store, record) if record else None, columns
    )


def _fit_and_save(
    examples: Examples, recipe: recipes.TrainingConfig, store: RunStore
) -> tuple[FitResult, DataFrame]:
    run = Run(recipe.experiment, recipe.model_name)
    fit = recipe.estimator.fit(examples)
    model_df = save_model(store.spark, f"{store.path}/model", fit.model)
    store.log(run, asdict(recipe.estimator) | dict(fit.details), {})
    return fit, model_df


def _conform_to_schema(
    spark: SparkSession, results: DataFrame | None, columns: str
) -> DataFrame:
    return (
        create_local_df(spark, [], columns)
        if results is None
        else results.to(StructType.fromDDL(columns))
    )
