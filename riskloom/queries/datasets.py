"""Jobs that process raw CSV files from the `dataset_lines` table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.operators.encoding import FeatureSpec
from riskloom.plans.preprocessing import PreparedSets, preprocess, quarantine_lines
from riskloom.schema import LOAN_COLUMNS
from riskloom.session import resolve_output_dir
from riskloom.sources import dataset_csv
from riskloom.sources.tables import read_table, table_path


def preprocess_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess raw CSV files into cleaned, encoded and scaled train and test sets."""
    return preprocess(
        spark,
        table_path(data_dir, "dataset_lines"),
        resolve_output_dir(spark, output_dir),
    )


def preprocess_with_inferred_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess raw CSV files with a partially known schema, adding extra columns that can be scaled as features."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    prepared = preprocess(
        spark, table_path(data_dir, "dataset_lines"), resolved_dir, add_further=True
    )
    extra_names = FeatureSpec.from_table(
        PreparedSets(spark, resolved_dir).specification()
    ).further_names
    return prepared.selectExpr(
        "* EXCEPT (features)",
        f"{literal(extra_names)}::array<string> AS extra_names",
        "features",
    )


def read_dataset_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read CSV files with varying headers into one typed table, and quarantine lines that cannot be parsed."""
    parsed = dataset_csv.parse_lines(read_table(spark, data_dir, "dataset_lines"))
    return dataset_csv.get_accepted_rows(
        quarantine_lines(parsed, resolve_output_dir(spark, output_dir))
    )


def validate_dataset_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file: check required columns, and count accepted lines and rejections by reason."""
    lines = read_table(spark, data_dir, "dataset_lines")
    line_statuses = dataset_csv.parse_lines(lines).drop(*LOAN_COLUMNS)
    return dataset_csv.build_file_reports(
        lines, quarantine_lines(line_statuses, resolve_output_dir(spark, output_dir))
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its normalised column name and flag name collisions."""
    return dataset_csv.explode_header_columns(
        read_table(spark, data_dir, "dataset_lines")
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values to identify which columns can be scaled."""
    return dataset_csv.infer_csv_column_types(
        read_table(spark, data_dir, "dataset_lines")
    )
