"""Read and write preprocessed data as four keyless CSV exports, for tools that align features and labels by position.

`X_train`, `X_test`, `y_train` and `y_test` are each a directory of CSV files with headers. Row order follows
file name order.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.functions.sql import aliased_columns
from riskloom.operators.ordered import with_window_aggregates, running_sum
from riskloom.operators.skew import join_lookup
from riskloom.schema import LABEL, SPLITS
from riskloom.session import checkpoint_frame, run_concurrently
from riskloom.sources.files import Folder, VersionedDocument
from riskloom.sources.text_lines import with_source_metadata

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_exports(
    df: DataFrame, feature_names: Sequence[str], order_by: Sequence[str], path: str
) -> None:
    """Export `features` and the label for each `split`, sorted by `order_by`, which must be a unique key.

    The four exports are written to a new directory under `path` and committed atomically once all are complete.
    """
    export_dir = f"exports-{uuid.uuid4().hex[:12]}"
    sorted_df = checkpoint_frame(
        df.select(*order_by, "split", "features", LABEL).orderBy(*order_by)
    )
    header = [" ".join(name.splitlines()) for name in feature_names]
    exports = {}
    for split in SPLITS:
        split_df = sorted_df.where(f"split = '{split}'")
        exports[f"X_{split}"] = split_df.selectExpr(
            *(f"get(features, {i})" for i in range(len(header)))
        ).toDF(*header)
        exports[f"y_{split}"] = split_df.select(LABEL).toDF("default")

    def write_export(name: str) -> None:
        exports[name].write.options(**_CSV_OPTIONS).csv(f"{path}/{export_dir}/{name}")

    run_concurrently(df.sparkSession, write_export, list(exports))
    VersionedDocument(df.sparkSession, f"{path}/_versions").replace(
        {"folder": export_dir}
    )


def read_exports(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read the exports at `path` and join features to labels by row position.

    Returns a DataFrame of `split`, `row_position`, the label and `features`, along with the feature names.
    `path` is an output path of `write_exports`, or any directory with the four files `X_train.csv` to `y_test.csv`.
    Raises `ValueError` if the feature and label row counts of a split differ.
    """
    paths = _get_export_paths(spark, path)
    feature_names = spark.read.options(**_CSV_OPTIONS).csv(paths["X", "train"]).columns
    values_expr = "cast(transform(split(line_text, ',', -1), cell -> nullif(cell, '')) AS array<double>)"
    parse_exprs = {
        "X": f"transform({values_expr}, cell -> {finite('cell')}) AS features",
        "y": f"int(line_text) AS {LABEL}",
    }
    (features_df, feature_counts), (labels_df, label_counts) = run_concurrently(
        spark,
        lambda kind: _read_in_order(
            spark, [paths[kind, split] for split in SPLITS], parse_exprs[kind]
        ),
        "Xy",
    )
    if feature_counts != label_counts:
        raise ValueError(
            f"The exports at {path} hold {feature_counts} feature rows but {label_counts} labels."
        )
    return labels_df.join(features_df, ["split", "row_position"]), feature_names


def _get_export_paths(spark: SparkSession, path: str) -> dict[tuple[str, str], str]:
    manifest = VersionedDocument(spark, f"{path}/_versions").read()
    folder = Folder(spark, f"{path}/{manifest['folder']}" if manifest else path)
    suffix = "" if folder.exists("X_train") else ".csv"
    return {
        (kind, split): f"{folder.path}/{kind}_{split}{suffix}"
        for kind in "Xy"
        for split in SPLITS
    }


def _read_in_order(
    spark: SparkSession, paths: Sequence[str], parse_expr: str
) -> tuple[DataFrame, dict[str, int]]:
    """Parse the train and test exports with `parse_expr`, returning rows with positions and row counts per split.

    As in `with_line_numbers`, positions are derived from the row count of each file block, which avoids sorting lines.
    """
    train_df, test_df = (
        with_source_metadata(spark.read.text(path)).withColumn("split", F.lit(split))
        for split, path in zip(SPLITS, paths)
    )
    lines_df = checkpoint_frame(
        train_df.union(test_df).selectExpr(
            "*", "monotonically_increasing_id() AS line_id"
        )
    )
    block_keys = ["split", "file_name", "split_start"]
    block_aggs = aliased_columns(
        last_id="max(line_id)", n_rows="count(*) - int(split_start = 0)"
    )
    blocks_df = checkpoint_frame(lines_df.groupBy(*block_keys).agg(*block_aggs))
    # Part file numbers are only zero-padded to five digits, so sort by name length first.
    sort_key = "struct(length(file_name), file_name, split_start)"
    offsets_df = with_window_aggregates(
        blocks_df, ["split"], sort_key, [running_sum("last_position", "n_rows")]
    )
    # Null out headers before dropping them, since Spark may evaluate a downstream filter on the parsed value first.
    row_cols = aliased_columns(
        row_position="last_position - (last_id - line_id)",
        line_text="if(last_id - line_id < n_rows, line_text, NULL)",
    )
    rows_df = (
        join_lookup(lines_df, offsets_df, block_keys)
        .select("split", *row_cols)
        .where("line_text IS NOT NULL")
    )
    row_counts = dict(
        blocks_df.where("n_rows > 0").groupBy("split").sum("n_rows").collect()
    )
    return rows_df.selectExpr("split", "row_position", parse_expr), row_counts
