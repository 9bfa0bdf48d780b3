"""Limits that can be tuned per session, like any other Spark setting."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in `spark`, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Groups above this row count are treated as skewed and split, so no single task sorts or joins a whole group.
SKEW_THRESHOLD_ROWS = Setting("spark.riskloom.heavyGroupRows", 200_000)

# Target number of rows to sort per task, for jobs that set their own shuffle partition count.
ROWS_PER_TASK = Setting("spark.riskloom.taskRows", 1_000_000)

# A lookup table is broadcast only if its measured size is within this many bytes.
BROADCAST_THRESHOLD_BYTES = Setting("spark.riskloom.broadcastBytes", 32 << 20)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

_DEFAULTS_LOCK = threading.Lock()


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys that are not already set in the session."""
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
