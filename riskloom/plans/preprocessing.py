"""Preprocessing job that turns raw CSV files into cleaned, encoded and scaled train and test sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import clean_loans
from riskloom.operators.encoding import FeatureSpec, fit_specification
from riskloom.operators.examples import Examples
from riskloom.operators.frames import collect_at_most, compact_partitions
from riskloom.operators.splitting import stratified_split
from riskloom.schema import HAS_LABEL, LABEL, NUMERIC_COLUMNS, SPLITS
from riskloom.session import stage_as_parquet
from riskloom.sources.dataset_csv import (
    LINE_KEY,
    MAX_NUMERIC_COLUMNS,
    get_accepted_rows,
    profile_extra_columns,
    infer_numeric_columns,
    parse_lines,
    get_rejected_lines,
    with_extra_columns,
)
from riskloom.sources.processed_csv import read_exports, write_exports
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import read_table
from riskloom.sources.text_lines import read_lines


def quarantine_lines(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Materialise the output of `parse_lines`, quarantine rejected lines, and return all rows, including rejects."""
    parsed = stage_as_parquet(parsed)
    StoredTable(parsed.sparkSession, f"{output_dir}/quarantine/lines").replace(
        get_rejected_lines(parsed)
    )
    return parsed


class PreparedSets:
    """Preprocessing output: the `prepared` table, partitioned by split, and the `feature_spec` used to build it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.table = StoredTable(spark, f"{output_dir}/prepared")
        self._specification = StoredTable(spark, f"{output_dir}/feature_spec")

    def build(
        self,
        lines: DataFrame,
        numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
        properties: Mapping | None = None,
        add_further: bool = False,
    ) -> DataFrame:
        """Deterministically rebuild and overwrite the train and test sets from numbered CSV `lines`.

        Category levels are fitted on all labelled loans, means and standard deviations on the train split only.
        With `add_further`, extra numeric and boolean columns are added as features after the flags, and the
        `further_columns` table records which were included and why the others were excluded.
        """
        loans = get_accepted_rows(
            quarantine_lines(
                parse_lines(lines, numeric_columns, add_further), self.output_dir
            )
        )
        if add_further:
            profile_table = StoredTable(
                lines.sparkSession, f"{self.output_dir}/further_columns"
            )
            scalable_columns = profile_table.replace(
                profile_extra_columns(lines, loans, numeric_columns)
            ).where("can_be_scaled")
            extra_names = collect_at_most(
                scalable_columns, MAX_NUMERIC_COLUMNS, "further columns"
            )["column_name"].to_pylist()
            loans = with_extra_columns(loans, sorted(extra_names))
        loans = stage_as_parquet(clean_loans(loans, LINE_KEY).drop("copies"))
        quarantine = StoredTable(
            lines.sparkSession, f"{self.output_dir}/quarantine/unlabelled"
        )
        quarantine.replace(
            compact_partitions(loans.where(f"({HAS_LABEL}) IS NOT TRUE"))
        )

        split_loans = stratified_split(loans.where(HAS_LABEL), LINE_KEY)
        spec = FeatureSpec.from_table(
            self._specification.replace(
                fit_specification(split_loans, "split = 'train'")
            )
        )
        prepared = spec.encode(split_loans).select(
            *LINE_KEY, "loan_id", LABEL, "split", "features"
        )
        metadata = {
            "feature_names": spec.names,
            "specification_version": self._specification.version(),
        }
        return self.table.replace(
            prepared,
            partition_by=["split"],
            properties=metadata | dict(properties or {}),
        )

    def specification(self) -> DataFrame:
        """Return the feature spec used for the current sets, even if a later run failed after saving a newer one."""
        return self._specification.read(
            self.table.properties()["specification_version"]
        )

    def examples(self) -> Examples:
        """Return the current sets as `Examples` for training."""
        return Examples.of(
            self.table.read(), LINE_KEY, self.table.properties()["feature_names"]
        )

    def export_csv(self) -> None:
        """Write the current sets to `processed` as four CSV exports without key columns."""
        feature_names = self.table.properties()["feature_names"]
        write_exports(
            self.table.read(), feature_names, LINE_KEY, f"{self.output_dir}/processed"
        )


def preprocess(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    infer_numeric: bool = False,
    add_further: bool = False,
) -> DataFrame:
    """Preprocess a CSV file, a directory of CSV files or a Parquet table of CSV lines, and return the stored rows.

    With `infer_numeric`, inferred numeric columns replace the nine default ones, at the cost of an extra pass.
    With `add_further`, extra columns that can be scaled are also included; they never cause a line to be rejected.
    """
    lines = read_lines(spark, input_path)
    numeric_columns = infer_numeric_columns(lines) if infer_numeric else NUMERIC_COLUMNS
    return PreparedSets(spark, output_dir).build(
        lines, numeric_columns, add_further=add_further
    )


def load_prepared(spark: SparkSession, path: str) -> tuple[Examples, DataFrame | None]:
    """Load `preprocess` output and its feature spec, falling back to the four CSV exports at `path` with no spec."""
    prepared = PreparedSets(spark, path)
    if prepared.table.version():
        return prepared.examples(), prepared.specification()
    exported_rows, feature_names = read_exports(spark, path)
    # Training may reassign rows to another split, so copy the original split to keep the row key stable.
    keyed_rows = exported_rows.where(HAS_LABEL).selectExpr("*", "split AS export")
    return (
        Examples.of(
            stage_as_parquet(keyed_rows, ["split"]),
            ["export", "row_position"],
            feature_names,
        ),
        None,
    )


def read_examples(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> Examples:
    """Read the labelled rows for `splits` from the `feature_rows` and `label_rows` tables in `data_dir`."""
    features = read_table(spark, data_dir, "feature_rows")
    labels = read_table(spark, data_dir, "label_rows")
    return Examples.from_tables(features, labels, splits)
