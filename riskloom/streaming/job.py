"""Shared helpers for starting and resuming streaming jobs and writing aggregates incrementally."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.sql import is_one_of
from riskloom.operators.frames import create_local_df
from riskloom.operators.skew import fits_broadcast
from riskloom.session import is_local
from riskloom.settings import SHUFFLE_PARTITIONS, temporary_defaults
from riskloom.sources.stored import StoredTable

ROLLUP_BUCKETS = 32

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query. Restarting it with the same `output_dir` resumes from its checkpoint.

    Spark replays the uncommitted micro-batch on restart, so every job's writes are idempotent.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output_dir: str
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`.

        State store settings on the session take precedence over the job's defaults.
        """
        default_conf = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # AQE does not coalesce streaming partitions, and each partition has its own RocksDB instance.
            default_conf[SHUFFLE_PARTITIONS.key] = str(
                self.spark.sparkContext.defaultParallelism
            )
        writer = self.writer.option(
            "checkpointLocation", f"{self.output_dir}/_progress"
        ).trigger(**trigger)
        # A query copies the session config when it starts, so the original settings can be restored afterwards.
        with temporary_defaults(self.spark, default_conf):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, assuming that rows with the same keys are identical.

    Spark has no map-side step for streaming deduplication, so a heavily duplicated key would overload one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    columns = stream_df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(
                columns, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def create_foreach_batch_job(
    stream_df: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame], object],
    table: StoredTable,
    schema: str | StructType,
    output_dir: str,
) -> StreamJob:
    """Create a job that calls `write_batch` on each micro-batch. Its result is `table`, empty until the first write."""

    def read_result() -> DataFrame:
        return (
            table.read()
            if table.version()
            else create_local_df(table.spark, [], schema)
        )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    return StreamJob(stream_df.sparkSession, writer, output_dir, read_result)


def create_aggregate_job(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> StreamJob:
    """Create a job that upserts the updated groups of a streaming aggregation into the table `name`."""
    table = StoredTable(agg_df.sparkSession, f"{output_dir}/{name}")
    return create_foreach_batch_job(
        agg_df,
        "update",
        lambda batch_df: table.upsert(batch_df, keys),
        table,
        agg_df.schema,
        output_dir,
    )


def create_rollup_job(
    parts: DataFrame,
    key: str,
    part_col: str,
    rollup_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
    name: str,
) -> StreamJob:
    """Create a job that rolls up a few partial aggregates per `key`, for results a stream cannot aggregate directly.

    `parts` is a streaming aggregation by `key` and `part_col`. For the keys updated in a micro-batch, all stored
    partial aggregates are passed to `rollup_fn` and the result is upserted into the table `name`. Partial aggregates
    are partitioned by hash bucket of `key`, so each micro-batch reads only the affected buckets.
    """
    spark = parts.sparkSession
    table = StoredTable(spark, f"{output_dir}/{name}")
    stored_parts = StoredTable(spark, f"{output_dir}/{name}_parts")

    def write_batch(batch_df: DataFrame) -> None:
        bucketed_df = batch_df.withColumn(
            "bucket", F.pmod(F.hash(key), F.lit(ROLLUP_BUCKETS))
        ).hint("rebalance", "bucket")
        changed = stored_parts.upsert(
            bucketed_df, [key, part_col], partition_by=["bucket"]
        )
        table.upsert(
            rollup_fn(parts_of_touched_keys(stored_parts, changed, key)), [key]
        )

    schema = rollup_fn(create_local_df(spark, [], parts.schema)).schema
    return create_foreach_batch_job(
        parts, "update", write_batch, table, schema, output_dir
    )


def parts_of_touched_keys(
    stored_parts: StoredTable, changed: DataFrame, key: str
) -> DataFrame:
    """Read all current partial aggregates for the keys in `changed`, pruning the other bucket partitions."""
    bucket_filter = is_one_of(
        "bucket", (row.bucket for row in changed.select("bucket").distinct().collect())
    )
    changed_keys_df = changed.select(key).distinct()
    changed_keys_df = (
        F.broadcast(changed_keys_df)
        if fits_broadcast(changed_keys_df)
        else changed_keys_df
    )
    return stored_parts.read(
        narrow=lambda df: df.where(bucket_filter).join(
            changed_keys_df, key, "left_semi"
        )
    ).drop("bucket")
