"""Jobs for parsed but uncleaned loans (`loan_applications`) and new applications (`incoming_applications`)."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import banding, cleaning, encoding, splitting, validation
from riskloom.plans.applications import clean_messages, merge_updates
from riskloom.schema import ATTRIBUTE_COLUMNS, CATEGORICAL_COLUMNS, HAS_LABEL, LABEL
from riskloom.session import checkpoint_frame, resolve_output_dir
from riskloom.sources.stored import output_table
from riskloom.sources.tables import read_table


def clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean loan values, then deduplicate the cleaned rows."""
    return output_table(spark, output_dir, "clean_loans").replace(
        _read_clean_loans(spark, data_dir)
    )


def validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition raw loans into passed and quarantined rows, and count the failures for each check."""
    validated_loans = validation.validate_loans(
        read_table(spark, data_dir, "loan_applications")
    )
    stored_loans = output_table(spark, output_dir, "checked_loans").replace(
        validated_loans, partition_by=["status"]
    )
    return validation.summarise_validation(stored_loans)


def conflicting_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with conflicting records after cleaning, and the columns that differ."""
    return cleaning.conflicting_loans(read_table(spark, data_dir, "loan_applications"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw numeric columns by label: counts, range, and approximate quantiles and distinct counts."""
    return validation.profile_numeric_columns(
        read_table(spark, data_dir, "loan_applications")
    )


def attribute_information_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's default rate per bin and its information value."""
    return banding.weights_of_evidence(_read_clean_loans(spark, data_dir))


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly data drift between new applications and the loans used for training."""
    messages = clean_messages(read_table(spark, data_dir, "incoming_applications"))
    return banding.monthly_drift(_read_clean_loans(spark, data_dir), messages)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's sorted levels with their one-hot indicator, loan count and default count."""
    return encoding.level_report(_read_clean_loans(spark, data_dir))


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns, dropping the first level of each, and save the indicator order."""
    loans = checkpoint_frame(
        _read_clean_loans(spark, data_dir).select(
            "row_no", "loan_id", *CATEGORICAL_COLUMNS
        )
    )
    level_index = output_table(spark, output_dir, "indicators").replace(
        encoding.index_category_levels(loans)
    )
    return encoding.one_hot_encode(loans, level_index).select(
        "row_no", "loan_id", "indicators", "active_names"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a deterministic 80/20 stratified split of the cleaned, labelled loans, with exact counts per class."""
    split_loans = splitting.stratified_split(
        checkpoint_frame(_read_clean_loans(spark, data_dir).where(HAS_LABEL)),
        ["row_no"],
    )
    stored_loans = output_table(spark, output_dir, "split_loans").replace(
        split_loans, partition_by=["split"]
    )
    return stored_loans.select("row_no", "loan_id", LABEL, "split")


def fit_feature_spec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the feature spec (levels, means and standard deviations) so new data is encoded consistently."""
    return _save_feature_spec(spark, data_dir, output_dir).where(
        "feature_no IS NOT NULL"
    )


def transform_incoming_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and scale new applications using the feature spec fitted on existing loans."""
    spec = encoding.FeatureSpec.from_table(
        _save_feature_spec(spark, data_dir, output_dir)
    )
    messages = clean_messages(read_table(spark, data_dir, "incoming_applications"))
    return spec.encode(messages).select("message_id", "loan_id", "features", "n_unseen")


def merge_application_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new applications into the stored loan table, preserving existing labels."""
    loans = read_table(spark, data_dir, "loan_applications")
    messages = read_table(spark, data_dir, "incoming_applications")
    return merge_updates(loans, messages, resolve_output_dir(spark, output_dir))


def _read_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_loans(read_table(spark, data_dir, "loan_applications"))


def _save_feature_spec(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    spec_df = encoding.fit_specification(
        checkpoint_frame(_read_clean_loans(spark, data_dir).select(*ATTRIBUTE_COLUMNS))
    )
    return output_table(spark, output_dir, "feature_spec").replace(spec_df)
