"""Read text files with line numbers, without forcing each file into a single task."""

import re

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, aliased_columns
from riskloom.operators.skew import join_lookup
from riskloom.schema import TABLE_SCHEMAS
from riskloom.session import checkpoint_frame
from riskloom.sources.files import get_dir_uri_path
from riskloom.sources.tables import create_stream_reader, stream_parquet

CSV_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.gz,csv.bz2}",
}


def with_source_metadata(
    text_df: DataFrame, file_name_expr: str = "_metadata.file_path"
) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file name and input split offset."""
    return text_df.select(
        *aliased_columns(
            file_name=file_name_expr,
            split_start="_metadata.file_block_start",
            line_text="value",
        )
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert the output of `with_source_metadata` to `file_name`, `line_no` (1-based) and `line_text`.

    A task reads an input split sequentially, so its lines get consecutive IDs, which a checkpoint makes stable.
    A line's number is its position within the split plus the line count of the file's preceding splits.
    """
    lines_df = checkpoint_frame(
        text_df.selectExpr("*", "monotonically_increasing_id() AS line_id")
    )
    splits_df = lines_df.groupBy("file_name", "split_start").agg(
        *aliased_columns(last_id="max(line_id)", n_lines="count(*)")
    )
    offset_expr = (
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_id"
    )
    offsets_df = splits_df.select(
        "file_name", "split_start", *aliased_columns(shift=offset_expr)
    )
    joined_df = join_lookup(lines_df, offsets_df, ["file_name", "split_start"])
    return joined_df.selectExpr("file_name", "line_id + shift AS line_no", "line_text")


def is_line_table(path: str) -> bool:
    """Return whether `path` refers to a Parquet table of lines rather than raw CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file, a directory tree of CSV files, or a `*.parquet` table of lines.

    File names are relative to the directory, so moving it changes neither row keys nor the train/test split.
    """
    if is_line_table(path):
        return spark.read.schema(TABLE_SCHEMAS["dataset_lines"]).parquet(path)
    text_df = spark.read.options(**CSV_FILE_OPTIONS).text(path)
    if text_df.isEmpty():
        raise FileNotFoundError(f"There are no CSV lines at {path}.")
    dir_prefix_pattern = literal(f"^.*?{re.escape(get_dir_uri_path(spark, path))}")
    return with_line_numbers(
        with_source_metadata(
            text_df, f"regexp_replace(_metadata.file_path, {dir_prefix_pattern}, '')"
        )
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a `*.parquet` table of lines or a CSV directory. CSV micro-batches still need `with_line_numbers`."""
    if is_line_table(path):
        return stream_parquet(
            spark, path, TABLE_SCHEMAS["dataset_lines"], files_per_batch
        )
    return with_source_metadata(
        create_stream_reader(spark, files_per_batch)
        .options(**CSV_FILE_OPTIONS)
        .text(path)
    )
