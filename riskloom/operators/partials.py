"""Tree aggregation for state held in one fixed-size array, such as a covariance matrix or a gradient.

In SQL this would take hundreds of aggregate expressions. Instead, each task reduces its Arrow batches to a partial
aggregate with NumPy, and Spark merges the partials level by level until few enough remain to collect.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

# Maximum number of partial aggregates per merge. The fan-in is reduced if they would exceed the byte limit.
FAN_IN = 64
_MAX_MERGE_BYTES = 128 << 20

_SUMMARY_SCHEMA = StructType().add("summary", BinaryType())

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def arrow_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array; nulls become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_arrow_list_array(values: pa.Array, width: int) -> pa.ListArray:
    """Group consecutive `values` into an Arrow column of arrays of length `width`."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width), values)


def get_merge_depth(num_partials: int, bytes_per_partial: int) -> int:
    """Return the tree depth needed to merge `num_partials` partial aggregates within the fan-in limit."""
    return max(1, math.ceil(math.log(num_partials, _get_fan_in(bytes_per_partial))))


class ArrayAggregator:
    """Runs array-valued aggregations over one DataFrame and can be reused for multiple passes."""

    def __init__(self, frame: DataFrame):
        self._frame = frame
        self._partitions = frame.rdd.getNumPartitions()

    def aggregate(
        self,
        zero_value: np.ndarray,
        aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
        merge: MergeFunction = np.add,
    ) -> np.ndarray:
        """Merge `aggregate_batch(batch)` over all batches. Partials share the shape and dtype of the identity `zero_value`."""
        shape, dtype = zero_value.shape, zero_value.dtype

        def deserialise(buffers: Iterable[bytes]) -> Iterator[np.ndarray]:
            return (np.frombuffer(buffer, dtype).reshape(shape) for buffer in buffers)

        def merge_and_serialise(
            partials: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            first = next(partials, None)
            if first is not None:
                yield pa.record_batch(
                    {
                        "summary": [
                            reduce(merge, partials, first).astype(dtype).tobytes()
                        ]
                    }
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_and_serialise(
                aggregate_batch(batch) for batch in batches if batch.num_rows
            )

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge_and_serialise(
                deserialise(
                    scalar.as_py() for batch in batches for scalar in batch["summary"]
                )
            )

        fan_in = _get_fan_in(zero_value.nbytes)
        partials_df, num_partitions = (
            self._frame.mapInArrow(aggregate_partition, _SUMMARY_SCHEMA),
            self._partitions,
        )
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                merge_partition, _SUMMARY_SCHEMA
            )
        return reduce(
            merge, deserialise(row.summary for row in partials_df.collect()), zero_value
        )


def _get_fan_in(bytes_per_partial: int) -> int:
    return min(FAN_IN, max(2, _MAX_MERGE_BYTES // bytes_per_partial))
