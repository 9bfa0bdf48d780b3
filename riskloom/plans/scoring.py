"""Batch scoring of new loans with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, aliased_columns, quoted, sum_of
from riskloom.models.persistence import load_model
from riskloom.operators.cleaning import clean_values
from riskloom.plans.applications import clean_messages
from riskloom.plans.comparison import best_model_path
from riskloom.plans.preprocessing import quarantine_lines
from riskloom.schema import FLAG_COLUMNS
from riskloom.sources.dataset_csv import (
    get_accepted_rows,
    parse_lines,
    with_extra_columns,
)
from riskloom.sources.stored import StoredTable
from riskloom.sources.text_lines import read_lines


def score_files(
    spark: SparkSession, model_path: str, input_path: str, output_dir: str
) -> DataFrame:
    """Score every parseable line of the raw CSV files and write the `scores` table. No label column is required."""
    model = load_model(spark, model_path)
    spec = model.required_specification()
    parsed = parse_lines(
        read_lines(spark, input_path),
        spec.numbers,
        keep_further=bool(spec.further_names),
    )
    loans = clean_values(
        with_extra_columns(
            get_accepted_rows(quarantine_lines(parsed, output_dir)), spec.further_names
        )
    )
    return StoredTable(spark, f"{output_dir}/scores").replace(model.score_loans(loans))


def score_applications(
    spark: SparkSession, workflow_dir: str, messages: DataFrame, output_dir: str
) -> DataFrame:
    """Score deduplicated messages using only the workflow's saved best model, and write the `scores` table.

    `n_missing` counts missing or invalid numeric and flag values; `n_unseen` counts categories not seen in training.
    """
    model = load_model(spark, best_model_path(workflow_dir))
    null_indicators = [
        f"int({quoted(name)} IS NULL)"
        for name in (*model.required_specification().numbers, *FLAG_COLUMNS)
    ]
    model_metadata = aliased_columns(
        model_name=literal(model.name), threshold=f"double({literal(model.threshold)})"
    )
    scored = model.score_loans(
        clean_messages(messages).select(
            "*", *aliased_columns(n_missing=sum_of(null_indicators))
        )
    )
    predictions = scored.select(
        "message_id",
        "loan_id",
        *model_metadata,
        "n_missing",
        "n_unseen",
        "score",
        "prediction",
    )
    return StoredTable(spark, f"{output_dir}/scores").replace(predictions)
