"""Feature engineering jobs on the preprocessed `feature_rows` and `label_rows` tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import oversampling, scaling
from riskloom.operators.examples import feature_columns, pack_features, shape_report
from riskloom.operators.moments import covariance_table
from riskloom.operators.weights import with_sample_weights
from riskloom.plans.preprocessing import read_examples
from riskloom.schema import HAS_LABEL
from riskloom.session import checkpoint_frame, resolve_output_dir
from riskloom.sources.processed_csv import read_exports, write_exports
from riskloom.sources.stored import output_table
from riskloom.sources.tables import read_table


def prepared_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join features to labels and report row, label, missing value and feature counts per split."""
    return shape_report(
        read_table(spark, data_dir, "feature_rows"),
        read_table(spark, data_dir, "label_rows"),
    )


def feature_scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's missing values, mean, standard deviation and range between train and test."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return scaling.compare_splits(features_df, feature_columns(features_df))


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the training split, save it, and apply it to all rows."""
    features_df = read_table(spark, data_dir, "feature_rows")
    scaler = scaling.fit_scaler(
        features_df.where("split = 'train'"), feature_columns(features_df)
    )
    return scaling.apply_scaler(
        features_df, output_table(spark, output_dir, "scaler").replace(scaler)
    )


def fill_missing_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag missing values and impute them below the training range, for tree learners that cannot handle them."""
    features_df = read_table(spark, data_dir, "feature_rows")
    imputer = scaling.fit_imputer(
        features_df.where("split = 'train'"), feature_columns(features_df)
    )
    return scaling.apply_imputer(
        features_df, output_table(spark, output_dir, "fills").replace(imputer)
    )


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights for labelled training rows under the balanced, ratio and fixed schemes."""
    train_keys_df = (
        read_table(spark, data_dir, "feature_rows")
        .where("split = 'train'")
        .select("row_no")
    )
    labels_df = read_table(spark, data_dir, "label_rows").where(HAS_LABEL)
    return with_sample_weights(
        checkpoint_frame(train_keys_df.join(labels_df, "row_no"))
    )


def class_covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class feature means and covariances, which also reveal collinear columns."""
    return covariance_table(read_examples(spark, data_dir, ["train"]))


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the training set with SMOTE, save it, and return the synthetic rows."""
    examples = read_examples(spark, data_dir, ["train"])
    synthetic_df = oversampling.synthetic_rows(examples)
    balanced_df = oversampling.enlarged_train_rows(examples, synthetic_df)
    saved_df = output_table(spark, output_dir, "balanced_train").replace(
        balanced_df, partition_by=["is_synthetic"]
    )
    return saved_df.where("is_synthetic").select(*synthetic_df.columns)


def export_processed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four CSV exports without join keys and read them back, matching features to labels by position."""
    path = f"{resolve_output_dir(spark, output_dir)}/processed"
    features_df = read_table(spark, data_dir, "feature_rows")
    joined_df = pack_features(features_df).join(
        read_table(spark, data_dir, "label_rows"), "row_no"
    )
    write_exports(joined_df, feature_columns(features_df), ["row_no"], path)
    return read_exports(spark, path)[0]
