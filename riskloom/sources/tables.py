"""Readers for the input tables. Each is a Parquet file or directory `<name>.parquet` with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table `name` as a stream of its existing and newly added files."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # The file stream source requires a directory or a glob. Using a glob lets the path be a single file too.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent_dir}{separator}{{{name}}}")
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to `files_per_batch` files per micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
