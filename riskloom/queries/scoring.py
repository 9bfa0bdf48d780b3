"""Jobs that score loans with saved models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation.importance import loss_increases, permuted_test_rows
from riskloom.models.catalogue import linear_scores, tree_scores
from riskloom.models.persistence import load_model
from riskloom.operators.examples import feature_columns, pack_features
from riskloom.operators.frames import create_local_df, spread
from riskloom.plans.applications import clean_messages, train_on_raw_loans
from riskloom.plans.comparison import best_model_from_files
from riskloom.plans.preprocessing import read_examples
from riskloom.plans.scoring import score_applications
from riskloom.schema import LABEL
from riskloom.session import resolve_output_dir
from riskloom.sources.stored import output_table
from riskloom.sources.tables import read_table, table_path


def score_linear_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw applications with every saved linear model, each with its own encoding and scaling."""
    messages_df = clean_messages(read_table(spark, data_dir, "incoming_applications"))
    scores = linear_scores(
        messages_df,
        read_table(spark, data_dir, "saved_models"),
        ["message_id", "loan_id"],
    )
    return output_table(spark, output_dir, "linear_scores").replace(
        scores, partition_by=["model_id"]
    )


def score_tree_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score preprocessed rows, including those with missing values, with every saved forest and boosted model."""
    features_df, models_df, nodes_df = (
        read_table(spark, data_dir, name)
        for name in ("feature_rows", "saved_models", "tree_nodes")
    )
    scores = tree_scores(
        pack_features(spread(features_df)),
        feature_columns(features_df),
        models_df,
        nodes_df,
        ["row_no"],
    )
    return output_table(spark, output_dir, "tree_scores").replace(
        scores, partition_by=["model_id"]
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each saved tree model's features by the increase in test loss when they are permuted."""
    examples = read_examples(spark, data_dir, ["test"])
    models_df = read_table(spark, data_dir, "saved_models")
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    passthrough_columns = [LABEL, "position", "feature_no"]
    scores = tree_scores(
        permuted_test_rows(examples),
        examples.feature_names,
        models_df,
        nodes_df,
        passthrough_columns,
    )
    importance_dfs = (loss_increases(df, examples.feature_names) for df in scores)
    return output_table(spark, output_dir, "feature_importance").replace(importance_dfs)


def train_and_score_incoming(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on raw loans, save the model with its encoding, and reload it to score new applications."""
    base_dir = resolve_output_dir(spark, output_dir)
    messages_df = clean_messages(read_table(spark, data_dir, "incoming_applications"))
    if train_on_raw_loans(
        read_table(spark, data_dir, "loan_applications"), f"{base_dir}/model"
    ):
        scored_df = load_model(spark, f"{base_dir}/model").score_loans(messages_df)
    else:
        scored_df = messages_df.selectExpr(
            "*", "double(NULL) AS score", "int(NULL) AS prediction"
        )
    return output_table(spark, base_dir, "scores").replace(
        scored_df.select("message_id", "loan_id", "score", "prediction")
    )


def score_with_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score applications with the best model trained on the raw CSV files, reusing saved results if available."""
    base_dir = resolve_output_dir(spark, output_dir)
    if (
        best_model_from_files(spark, table_path(data_dir, "dataset_lines"), base_dir)
        is None
    ):
        schema = """message_id bigint, loan_id bigint, model_name string, threshold double,
            n_missing int, n_unseen int, score double, prediction int"""
        return create_local_df(spark, [], schema)
    return score_applications(
        spark, base_dir, read_table(spark, data_dir, "incoming_applications"), base_dir
    )
