"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A window is a suffix truncated to the threshold length. Radix sorting the windows groups duplicates together, but
shuffling one row per byte would cost hundreds of times the corpus size. Windows are therefore shuffled in runs:

1. A window's anchor (minimizer) is its short substring with the lowest hash. Equal windows have equal anchors, so the
   anchor can serve as the most significant digit, and consecutive windows that share one form a run. Counting
   anchors proves most runs unique without shuffling any text.
2. The remaining runs are shuffled with their bytes into one bucket per anchor. A skewed bucket is split on
   progressively longer substrings around the anchor until it fits in a task.
3. Each bucket's windows are radix sorted on their own bytes.

Both the anchor count and the sort emit unique windows, which occur once and so need no join back to other
occurrences. All other windows are duplicates. Hashes are only used for partitioning: a collision sends more windows
to the sort, which compares the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    unflatten_bytes,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    iter_slices,
    limit_arrow_batch_size,
)
from riskloom.llm.expressions import let, text_key, join_on_text_key
from riskloom.llm.suffixes import (
    find_anchors,
    run_start_mask,
    fingerprints,
    run_starts_and_lengths,
    unique_windows,
)
from riskloom.operators.skew import join_lookup
from riskloom.session import checkpoint_frame, stage_as_parquet

_MAX_WINDOW = 1 << 16
_WINDOWS_PER_CHUNK = 1 << 16
_RUNS_PER_SORT = 4096
_MERGE_BYTES = 16 << 20
_SPLIT_FACTOR = 6

# Shuffle the text key as two longs, because aggregating fixed-width values avoids a sort.
_KEY_HALVES = [
    f"bigint(conv(hex(substring(key, {start}, 8)), 16, -10)) AS {name}"
    for name, start in (("high", 1), ("low", 9))
]
_KEY_FROM_HALVES = "unhex(lpad(hex(high), 16, '0') || lpad(hex(low), 16, '0')) AS key"
_LOCATION_SCHEMA = "high long, low long, start long"
_RUN_SCHEMA = f"{_LOCATION_SCHEMA}, weight long, bucket long, anchor long, bytes binary"


def remove_repeats(
    docs: DataFrame, window: int = 200, bucket_runs: int = 4096
) -> DataFrame:
    """Remove duplicate passages, adding `n_bytes` (UTF-8 size), the maximal `removed` byte ranges and `kept_bytes`.

    A byte of `text` is removed if it lies in a substring of `window` bytes that also occurs elsewhere in the input,
    including in the same text. Every occurrence is removed, so exact copies and duplicate rows end up empty unless
    they are shorter than `window`. Range boundaries may split a multi-byte character. Null text is treated as empty,
    ids may be null or duplicated, and existing output columns are overwritten. `bucket_runs` limits how much a task
    sorts at once and does not affect the result.
    """
    if not 1 <= window <= _MAX_WINDOW:
        raise ValueError(f"The window must be between 1 and {_MAX_WINDOW} bytes.")
    limit_arrow_batch_size(docs.sparkSession)
    sorter = _WindowSorter(window)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= window)
    n_windows = (F.octet_length("text") - window + 1).cast("long")
    text_stats = texts.groupBy(text_key().alias("key")).agg(
        F.max(n_windows).alias("n_windows"),
        F.count("*").alias("weight"),
        F.min("doc_id").alias("first_id"),
    )

    full_texts = texts.withColumns(
        {"ranges": F.array(_range_struct(F.lit(0), n_windows)), "weight": F.lit(1)}
    )
    runs = _pieces(full_texts, window).mapInArrow(
        sorter.anchor_runs, f"{_LOCATION_SCHEMA}, windows int, bucket long"
    )
    unique_runs = _sum_weights_by_key(
        runs.withColumn("weight", F.lit(1)), "bucket"
    ).where("weight = 1")
    candidate_ranges = text_stats.join(
        _unique_ranges_by_text(unique_runs), "key", "left"
    ).withColumn("ranges", _complement_ranges("unique", "n_windows"))
    candidate_ranges = stage_as_parquet(candidate_ranges.drop("unique")).where(
        "size(ranges) > 0"
    )

    deduplicated_texts = join_on_text_key(texts, candidate_ranges, "inner").where(
        "doc_id <=> first_id"
    )
    candidate_runs = _split_skewed_buckets(
        _pieces(deduplicated_texts, window).mapInArrow(
            sorter.runs_with_bytes, _RUN_SCHEMA
        ),
        sorter,
        bucket_runs,
    )
    sorted_runs = candidate_runs.repartition("bucket").sortWithinPartitions("bucket")
    verified_unique = _unique_ranges_by_text(
        sorted_runs.mapInArrow(sorter.sort_buckets, f"{_LOCATION_SCHEMA}, windows int")
    )

    unique_ranges = F.sort_array(
        F.concat(
            _complement_ranges("ranges", "n_windows"), F.coalesce("unique", F.array())
        )
    )
    duplicate_spans = F.transform(
        _complement_ranges(unique_ranges, "n_windows"),
        lambda run: _range_struct(run["start"], run["end"] + window - 1),
    )
    n_bytes = F.col("n_windows") + window - 1
    removals = candidate_ranges.join(verified_unique, "key", "left").withColumn(
        "removed",
        _complement_ranges(_complement_ranges(duplicate_spans, n_bytes), n_bytes),
    )
    return _strip_removed_ranges(
        join_on_text_key(docs, removals.select("key", "removed"))
    )


def _strip_removed_ranges(docs: DataFrame) -> DataFrame:
    """Add `n_bytes` and `kept_bytes`, the bytes outside the `removed` ranges. A null `removed` is treated as empty."""

    def concat_kept_bytes(content: Column) -> Column:
        parts = F.transform(
            _complement_ranges("removed", "n_bytes"),
            lambda gap: _slice_bytes(content, gap).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    n_bytes = F.expr("bigint(coalesce(octet_length(text), 0))")
    docs_with_size = docs.withColumns(
        {"removed": F.coalesce("removed", F.array()), "n_bytes": n_bytes}
    )
    return docs_with_size.withColumn(
        "kept_bytes", let(F.col("text").cast("binary"), concat_kept_bytes)
    )


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split the bytes covered by each text's window `ranges` into overlapping chunks of bounded size."""

    def split_range(window_range: Column) -> Column:
        starts = F.sequence(
            window_range["start"], window_range["end"] - 1, F.lit(_WINDOWS_PER_CHUNK)
        )
        return F.transform(
            starts,
            lambda start: _range_struct(
                start,
                F.least(start + _WINDOWS_PER_CHUNK, window_range["end"]) + window - 1,
            ),
        )

    def extract_chunks(content: Column) -> Column:
        spans = F.flatten(F.transform("ranges", split_range))
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), _slice_bytes(content, s).alias("bytes")
            ),
        )

    chunks = let(F.col("text").cast("binary"), extract_chunks)
    keyed_texts = texts.withColumn("key", text_key()).selectExpr(
        *_KEY_HALVES, "weight", "text", "ranges"
    )
    return keyed_texts.select("high", "low", "weight", F.inline(chunks))


def _sum_weights_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `weight` per key. The other columns are only meaningful where the total is 1."""
    other_aggs = (
        F.max(column).alias(column)
        for column in df.columns
        if column not in (*keys, "weight")
    )
    return (
        df.groupBy(*keys)
        .agg(F.sum("weight").alias("weight"), *other_aggs)
        .select(*df.columns)
    )


def _split_skewed_buckets(
    runs: DataFrame, sorter: "_WindowSorter", bucket_runs: int
) -> DataFrame:
    """Split buckets until each holds at most `bucket_runs` runs. Single-window runs cannot cause skew."""
    parts, span = [], sorter.choices
    while True:
        runs = stage_as_parquet(runs)
        skewed_buckets = checkpoint_frame(
            runs.groupBy("bucket").count().where(F.col("count") > bucket_runs)
        )
        if skewed_buckets.isEmpty() or parts and span == 1:
            return reduce(DataFrame.unionByName, parts, runs)
        flagged_runs, span = join_lookup(runs, skewed_buckets, ["bucket"], "left"), -(
            -span // _SPLIT_FACTOR
        )
        parts.append(flagged_runs.where("count IS NULL").drop("count"))
        skewed_runs = _sum_weights_by_key(
            flagged_runs.where("count IS NOT NULL").drop("count"),
            "bucket",
            "anchor",
            "bytes",
        )
        rebucketed_runs = skewed_runs.mapInArrow(
            lambda batches, span=span: sorter.split_runs(batches, span), _RUN_SCHEMA
        )
        runs = _sum_weights_by_key(rebucketed_runs, "bucket", "anchor", "bytes")


def _unique_ranges_by_text(unique_runs: DataFrame) -> DataFrame:
    """Collect the sorted `unique` window ranges for each text `key`. The array size is bounded by the text length."""
    grouped = (
        unique_runs.select("high", "low", "start", "windows")
        .repartition("high", "low")
        .groupBy("high", "low")
    )
    ranges = F.sort_array(
        F.collect_list(_range_struct(F.col("start"), F.col("start") + F.col("windows")))
    )
    return grouped.agg(ranges.alias("unique")).selectExpr(_KEY_FROM_HALVES, "unique")


def _range_struct(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _complement_ranges(ranges: Column | str, total: Column | str) -> Column:
    """Return the complement of `ranges` in [0, `total`). Starts and ends must be ascending; null counts as empty."""

    def find_gaps(sorted_ranges: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(sorted_ranges["end"], F.lit(0).cast("long")),
            F.concat(sorted_ranges["start"], upper_bound),
            _range_struct,
        )
        return F.filter(gaps, lambda gap: gap["start"] < gap["end"])

    upper_bound = F.array(total)
    return let(F.coalesce(ranges, F.array()), find_gaps)


def _slice_bytes(content: Column, span: Column) -> Column:
    return F.substring(
        content,
        (span["start"] + 1).cast("int"),
        (span["end"] - span["start"]).cast("int"),
    )


class _WindowSorter(NamedTuple):
    """Executor-side steps of the sort. A run's `anchor` column is the offset of its anchor within its `bytes`."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        return max(1, self.window // 5)

    @property
    def choices(self) -> int:
        return self.window - self.anchor_bytes + 1

    def anchor_runs(
        self, batches: Iterator[pa.RecordBatch], with_bytes: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Split text chunks into runs of windows that share an anchor."""
        for chunks in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["bytes"], _WINDOWS_PER_CHUNK)
        ):
            data, offsets = flatten_bytes(chunks["bytes"])
            words, start_limits = sliding_uint64(data), offsets[1:] - self.window + 1
            anchors = find_anchors(words, self.choices, self.anchor_bytes)[
                : start_limits[-1]
            ]
            is_run_start = run_start_mask(anchors)
            is_run_start[offsets[:-1]] = is_run_start[start_limits[:-1]] = True
            starts, counts = run_starts_and_lengths(is_run_start)
            rows = np.searchsorted(offsets, starts, "right") - 1
            starts, counts, rows = (
                values[starts < start_limits[rows]] for values in (starts, counts, rows)
            )
            location = _location_columns(chunks, rows, starts - offsets[rows])
            bucket = fingerprints(words, anchors[starts], self.anchor_bytes)
            if with_bytes:
                run_columns = {
                    "bucket": bucket,
                    "anchor": anchors[starts] - starts,
                    "bytes": self._cut(data, starts, counts),
                }
                yield pa.record_batch(
                    location | {"weight": chunks["weight"].take(rows)} | run_columns
                )
            else:
                yield pa.record_batch(
                    location | {"windows": counts.astype(np.int32), "bucket": bucket}
                )

    def runs_with_bytes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield anchor runs with the columns needed for sorting, merging duplicates map-side before the shuffle."""
        buffer, buffered_bytes = [], 0
        for batch in self.anchor_runs(batches, with_bytes=True):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _MERGE_BYTES:
                yield _merge_duplicate_runs(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _merge_duplicate_runs(buffer)

    def split_runs(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Split runs by window-to-anchor distance in steps of `span`, and rebucket on the bytes their windows share."""
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["bytes"], _WINDOWS_PER_CHUNK)
        ):
            data, offsets, rows, starts, distances = self._windows(batch)
            run_starts, counts = run_starts_and_lengths(
                run_start_mask(rows) | run_start_mask(distances // span)
            )
            rows = rows[run_starts]
            starts = starts[run_starts]
            distances = distances[run_starts]
            seeds = batch["bucket"].to_numpy()[rows] ^ distances // span
            bucket = fingerprints(
                sliding_uint64(data),
                starts + distances % span,
                self.window - span + 1,
                seeds,
            )
            run_columns = {
                "bucket": bucket,
                "anchor": distances,
                "bytes": self._cut(data, starts, counts),
            }
            location = _location_columns(batch, rows, starts - offsets[rows])
            yield pa.record_batch(
                location | {"weight": batch["weight"].take(rows)} | run_columns
            )

    def sort_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Radix sort each bucket and yield the runs of unique windows. The input must be sorted by bucket."""
        for batch in map(_merge_duplicate_runs, _rebatch_by_bucket(batches)):
            data, offsets, rows, starts, distances = self._windows(batch)
            groups = (
                np.unique(batch["bucket"].to_numpy(), return_inverse=True)[1][rows]
                * self.window
                + distances
            )
            is_unique = unique_windows(
                sliding_uint64(data), starts, groups, self.window
            )
            is_unique &= batch["weight"].to_numpy()[rows] == 1
            run_starts, counts = run_starts_and_lengths(
                run_start_mask(rows) | run_start_mask(is_unique)
            )
            run_starts, counts = (
                run_starts[is_unique[run_starts]],
                counts[is_unique[run_starts]],
            )
            location = _location_columns(
                batch, rows[run_starts], starts[run_starts] - offsets[rows[run_starts]]
            )
            yield pa.record_batch(location | {"windows": counts.astype(np.int32)})

    def _windows(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the runs' bytes and offsets, and each window's run index, start and distance to its anchor."""
        data, offsets = flatten_bytes(batch["bytes"])
        counts = np.diff(offsets) - self.window + 1
        rows = np.repeat(np.arange(len(batch)), counts)
        starts = expand_ranges(offsets[:-1], counts)
        return (
            data,
            offsets,
            rows,
            starts,
            (offsets[:-1] + batch["anchor"].to_numpy())[rows] - starts,
        )

    def _cut(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        lengths = counts + self.window - 1
        return unflatten_bytes(
            data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


def _location_columns(
    batch: pa.RecordBatch, rows: np.ndarray, relative_offsets: np.ndarray
) -> dict:
    start = batch["start"].to_numpy()[rows] + relative_offsets
    return {
        "high": batch["high"].to_numpy()[rows],
        "low": batch["low"].to_numpy()[rows],
        "start": start,
    }


def _merge_duplicate_runs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge duplicate runs within a task, using the same aggregation as `_sum_weights_by_key`."""
    aggregations = {"weight": "sum", "high": "max", "low": "max", "start": "max"}
    grouped = pa.Table.from_batches(batches).group_by(
        ["bucket", "anchor", "bytes"], use_threads=False
    )
    merged = grouped.aggregate(list(aggregations.items())).rename_columns(
        {f"{name}_{agg}": name for name, agg in aggregations.items()}
    )
    return pa.concat_batches(merged.select(batches[0].column_names).to_batches())


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Rebatch bucket-sorted runs into groups of a few thousand without splitting any bucket."""
    buffer = []
    for chunk in (
        batch[i : i + _RUNS_PER_SORT]
        for batch in batches
        for i in range(0, len(batch), _RUNS_PER_SORT)
    ):
        buckets = chunk["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield [*buffer, chunk[:last_bucket_start]]
            buffer = []
        buffer.append(chunk[last_bucket_start:])
    if buffer:
        yield buffer
