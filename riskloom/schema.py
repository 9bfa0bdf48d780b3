"""Loan application columns and input table schemas."""

NUMERIC_COLUMNS = (
    "age",
    "income",
    "loan_amount",
    "credit_score",
    "months_employed",
    "num_credit_lines",
    "interest_rate",
    "loan_term",
    "dtiratio",
)
FLAG_COLUMNS = ("has_mortgage", "has_dependents", "has_co_signer")
CATEGORICAL_COLUMNS = ("education", "employment_type", "marital_status", "loan_purpose")
ATTRIBUTE_COLUMNS = NUMERIC_COLUMNS + FLAG_COLUMNS + CATEGORICAL_COLUMNS
# Extra source columns beyond the known attributes are named with this prefix plus their header name. Normalised
# header names never contain a slash, so the prefixed name cannot collide with any other column.
EXTRA_COLUMN_PREFIX = "further/"

LABEL = "defaulted"
LOAN_COLUMNS = ("loan_id", *ATTRIBUTE_COLUMNS, LABEL)

# One-hot encoded columns of the preprocessed `feature_rows` table.
INDICATORS = (
    "education_doctorate",
    "education_secondary",
    "education_vocational",
    "employment_type_full_time",
    "employment_type_retired",
    "employment_type_self_employed",
    "marital_status_married",
    "marital_status_single",
    "loan_purpose_debt",
    "loan_purpose_home_repair",
    "loan_purpose_shop",
    "loan_purpose_study",
)
FEATURES = NUMERIC_COLUMNS + FLAG_COLUMNS + INDICATORS

HAS_LABEL = f"{LABEL} IN (0, 1)"
SPLITS = ("train", "test")
SEED = 42


def _columns_to_ddl(columns: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


_RAW_ATTRIBUTES_SCHEMA = f"{_columns_to_ddl(NUMERIC_COLUMNS, 'double')}, {_columns_to_ddl(FLAG_COLUMNS + CATEGORICAL_COLUMNS, 'string')}"

TABLE_SCHEMAS = {
    # Raw CSV files, one row per line; line 1 is the header.
    "dataset_lines": "file_name string, line_no bigint, line_text string",
    # Labelled loans, parsed but not cleaned; `row_no` is unique.
    "loan_applications": f"row_no bigint, loan_id bigint, {_RAW_ATTRIBUTES_SCHEMA}, defaulted int",
    # Stream of unlabelled applications; rows with the same `message_id` are duplicates.
    "incoming_applications": f"message_id bigint, submitted_at timestamp, loan_id bigint, {_RAW_ATTRIBUTES_SCHEMA}",
    # Encoded and scaled loans, and their labels; `row_no` is the join key and is unique in both tables.
    "feature_rows": f"row_no bigint, split string, {_columns_to_ddl(FEATURES, 'double')}",
    "label_rows": "row_no bigint, defaulted int",
    # Loan default probabilities predicted by previous runs.
    "run_scores": "run_id string, loan_id bigint, defaulted int, score double, scored_at timestamp",
    # Experiment tracking data: run parameters, metric log, JSON metrics records and loss curves.
    "training_runs": (
        "run_id string, experiment string, model_name string, run_status string, started_at timestamp, "
        "finished_at timestamp, params array<struct<param_name: string, param_value: string>>"
    ),
    "run_metrics": "run_id string, metric_name string, metric_value double, logged_at timestamp",
    "metric_files": "file_id bigint, written_at timestamp, body string",
    "boost_losses": "run_id string, round_no int, train_loss double, test_loss double",
    # Model catalogue: linear models store their terms inline; tree models store their nodes in `tree_nodes`.
    "saved_models": (
        "model_id bigint, model_name string, model_kind string, intercept double, threshold double, "
        "terms array<struct<source_column: string, category_level: string, center: double, spread: double, "
        "weight: double>>"
    ),
    "tree_nodes": (
        "model_id bigint, tree_no int, node_no bigint, feature_name string, cut double, missing_left boolean, "
        "leaf_value double"
    ),
}
