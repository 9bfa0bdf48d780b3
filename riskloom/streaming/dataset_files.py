"""Streaming ingestion of raw CSV files into a cleaned, deduplicated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import aliased_columns, quoted
from riskloom.operators.cleaning import clean_values
from riskloom.operators.frames import create_local_df
from riskloom.schema import NUMERIC_COLUMNS, TABLE_SCHEMAS
from riskloom.session import cached
from riskloom.sources.dataset_csv import (
    LINE_KEY,
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
)
from riskloom.sources.stored import StoredTable
from riskloom.sources.text_lines import with_line_numbers, stream_lines
from riskloom.streaming.job import StreamJob, create_foreach_batch_job


def load_dataset_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    numbers: Sequence[str] = NUMERIC_COLUMNS,
) -> StreamJob:
    """Stream a directory of CSV files, or a Parquet table of their lines, and append new cleaned loans to `loans`.

    Input files must be created atomically. Rejected lines are quarantined. Batches are deduplicated against the table
    by a SHA-256 row hash, so at most that one column of the table is read, and small batches avoid shuffling it.
    `numbers` lists the numeric columns, which `infer_numeric_columns` can infer from the existing files.
    """
    loans_table = StoredTable(spark, f"{output_dir}/loans")
    quarantine_table = StoredTable(spark, f"{output_dir}/quarantine/lines")
    empty_lines_df = create_local_df(spark, [], TABLE_SCHEMAS["dataset_lines"])
    schema = clean_values(
        get_accepted_rows(parse_lines(empty_lines_df, numbers)).drop(*LINE_KEY)
    ).schema
    columns = [*map(quoted, schema.names)]
    # Adding 0 converts -0.0 to 0.0, so that equal numbers produce the same hash.
    hash_fields = ", ".join(
        f"{name} + 0D AS {name}" if name in map(quoted, numbers) else name
        for name in columns
    )
    digest = aliased_columns(digest=f"unhex(sha2(to_json(struct({hash_fields})), 256))")

    def write_batch(batch_df: DataFrame) -> None:
        with cached(
            parse_lines(
                (
                    batch_df
                    if "line_no" in batch_df.columns
                    else with_line_numbers(batch_df)
                ),
                numbers,
            )
        ) as parsed_df:
            quarantine_table.upsert(get_rejected_lines(parsed_df).distinct(), LINE_KEY)
            cleaned_df = clean_values(
                get_accepted_rows(parsed_df).select(*columns)
            ).distinct()
            loans_table.append_new(cleaned_df.select("*", *digest), "digest")

    lines_df = stream_lines(spark, input_path, files_per_batch)
    job = create_foreach_batch_job(
        lines_df, "append", write_batch, loans_table, schema, output_dir
    )
    return StreamJob(spark, job.writer, output_dir, lambda: job.read().select(*columns))
