"""WARC archives with per-record compression using a shared Zstandard dictionary.

Individual records compress poorly because headers and page templates only repeat across records. A dictionary
trained on a sample of records captures this shared content. Every file starts with the dictionary in a skippable
frame, so any record can be read given only its offset.
"""

import itertools
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import SLICE_BYTES, iter_slices
from riskloom.llm.expressions import hash_fraction, text_key
from riskloom.llm.warc_format import (
    iter_archive_records,
    build_dictionary_frame,
    build_page_record,
    parse_record,
)
from riskloom.operators.skew import join_lookup
from riskloom.sources.files import qualify_path

_INDEX_SCHEMA = "page_id long, file string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_MIN_SAMPLES = 64
_BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    dictionary: bytes | None = None,
    compression_level: int = 3,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to a new `archive_dir` and return each record's file and offset.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response record and the others as revisit records referring to it. Rows sharing that id are all responses, and
    null ids sort lowest. Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and other
    columns are ignored.

    Each task attempt writes its own files, and Spark commits the index to `archive_dir/index` last. Orphan files
    from failed attempts are not indexed and are never read.
    """
    spark = pages.sparkSession
    warc_date = _format_timestamp(captured_at)
    archive_dir, dictionary = qualify_path(
        spark, archive_dir
    ), dictionary or build_dictionary(pages)
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task, (file_system, path) = TaskContext.get(), _file_system(archive_dir)
        compressor = zstandard.ZstdCompressor(
            compression_level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        rows = (
            row
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for file_no, first_row in enumerate(rows):
            file_name = f"part-{task.partitionId():05}-{task.taskAttemptId()}-{file_no:03}.warc.zst"
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{file_name}", None, _BUFFER_BYTES
            ) as stream:
                offset = stream.write(build_dictionary_frame(dictionary))
                for page in itertools.chain([first_row], rows):
                    length = stream.write(
                        compressor.compress(build_page_record(page, warc_date))
                    )
                    yield {
                        "page_id": page["page_id"],
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length
                    if offset >= file_bytes:
                        break

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in itertools.batched(write_files(batches), 10_000):
            yield pa.RecordBatch.from_pylist(list(entries), index_schema)

    keyed_df = _select_payloads(pages).withColumn(
        "key", text_key(F.col("payload").cast("string"))
    )
    grouped = keyed_df.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates_df = (
        grouped.agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    is_revisit = F.expr("refers_to IS NOT NULL AND page_id IS DISTINCT FROM refers_to")
    records_df = (
        join_lookup(keyed_df, duplicates_df, ["key"], "left")
        .withColumn("is_revisit", is_revisit)
        .drop("key")
    )
    records_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )
    return _read_index(spark, archive_dir)


def read_warc(
    spark: SparkSession, archive_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the records that `write_warc` committed to `archive_dir`, validating their lengths and digests.

    Revisit records have the size and digest of the full payload but a null `payload`. URLs are returned percent-encoded.
    """
    archive_dir, spark_schema = qualify_path(spark, archive_dir), StructType.fromDDL(
        _RECORD_SCHEMA
    )
    spark_schema = spark_schema if with_payloads else spark_schema[:-1]
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, path), rows, buffered_bytes = _file_system(archive_dir), [], 0
        for file_name in (
            file_name for batch in batches for file_name in batch["file"].to_pylist()
        ):
            with file_system.open_input_stream(
                f"{path}/{file_name}", None, _BUFFER_BYTES
            ) as stream:
                for record in iter_archive_records(stream):
                    rows.append(parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = _read_index(spark, archive_dir).select("file").distinct()
    return files_df.repartition(max(1, files_df.count())).mapInArrow(
        read_partition, spark_schema
    )


def build_dictionary(
    pages: DataFrame,
    max_bytes: int = 110 << 10,
    sample_records: int = 2000,
    sample_bytes: int = 16 << 10,
) -> bytes:
    """Train a Zstandard dictionary of up to `max_bytes` on a hash-based sample of at most `sample_records` pages.

    Each sampled payload is truncated to `sample_bytes`. These limits only affect the compression ratio.
    """
    sample_fraction = sample_records / max(1, pages.count())
    sampled_df = _select_payloads(pages).where(
        hash_fraction("page_id", "url") < sample_fraction
    )
    truncated_columns = {
        column: F.substring(column, 1, sample_bytes) for column in ("url", "payload")
    }
    rows = (
        sampled_df.withColumns(truncated_columns)
        .limit(sample_records)
        .toArrow()
        .to_pylist()
    )
    rows = rows or [{"page_id": None, "url": None, "payload": b""}]
    samples = sorted(
        build_page_record(row | {"is_revisit": False}, _format_timestamp(None))
        for row in rows
    )
    # Dictionary training fails with too few samples, so repeat them to reach the minimum.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _select_payloads(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )


def _read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def _format_timestamp(timestamp: datetime | None) -> str:
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI (mounted path, HDFS, S3, GCS or Azure storage) to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
