"""Spark session setup and shared storage for intermediate results."""

import logging
import os
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from urllib.parse import urlsplit

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quoted
from riskloom.sources.files import create_temp_dir

log = logging.getLogger(__name__)

_CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # These tables compress well and are expensive to process per row, so parallelise even a few megabytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    _CLEAN_CHECKPOINTS_KEY: "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Short Python tasks take about twice as long over TCP. Unix domain sockets are opt-in on clusters, because
# container temp directories can exceed the socket path length limit.
_LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)
_FOLDER_LOCK = threading.Lock()


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other SparkSession."""
    default_settings = _SETTINGS | (
        _LOCAL_SETTINGS if _is_local_master(master or "") else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map={**default_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return _is_local_master(spark.sparkContext.master)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that ends with it.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_LOCK:
        current_dir = context.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path or "/")
            not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(
                tempfile.mkdtemp(prefix="riskloom-", dir=SparkFiles.getRootDirectory())
            )
        return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new path in the shared directory for callers that only need the returned rows."""
    return output_dir or new_temp_path(spark, "output")


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    _warn_if_cleanup_disabled(frame.sparkSession.sparkContext)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise `frame` as Parquet, a compact alternative to `checkpoint_frame` with column and partition pruning.

    The files are retained until the application ends.
    """
    spark = frame.sparkSession
    path = f"{create_temp_dir(spark, get_shared_dir(spark))}/rows"
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        spark.read.schema(frame.schema)
        .parquet(path)
        .select(*map(quoted, frame.columns))
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` and unpersist it on exit. Unlike a checkpoint this leaves no files, as streaming requires."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Sequence[T], max_workers: int = 5
) -> list[R]:
    """Run `job` for each item in a thread pool, overlapping Spark actions to keep executors busy."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


@cache
def _warn_if_cleanup_disabled(context: SparkContext) -> None:
    if context.getConf().get(_CLEAN_CHECKPOINTS_KEY, "false").lower() != "true":
        log.warning(
            "Checkpoints will pile up in the shared folder, because %s is off.",
            _CLEAN_CHECKPOINTS_KEY,
        )
