"""An LSH forest over MinHash signatures of word shingles.

Each text has one path per tree, built from eight of its MinHash values. Sorting a tree's paths makes those with the
longest common prefix adjacent. A path is packed into one integer: a hash of the first four values (its root bucket),
followed by a four-bit label for each remaining value.

Texts with Jaccard similarity J share a root bucket in a given tree with probability J ** 4.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import append_batch_columns, mix64, split_words
from riskloom.operators.skew import join_lookup

_ROOT_DEPTH, _FULL_DEPTH, _LABEL_BITS = 4, 8, 4
_TAIL_BITS = (_FULL_DEPTH - _ROOT_DEPTH) * _LABEL_BITS
_SHINGLE_BATCH_SIZE = 512


class LshForest(NamedTuple):
    """An LSH forest for shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent`.

    The tree count is chosen so that a pair at the threshold shares no root bucket with probability at most
    `miss_rate`. `region_size` and `neighbours` only affect how early matches are found.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 1e-5
    region_size: int = 16
    neighbours: int = 2

    @property
    def trees(self) -> int:
        """The number of trees needed to achieve `miss_rate`."""
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent.")
        tree_miss_rate = 1 - (self.percent / 100) ** _ROOT_DEPTH
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def with_paths(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `paths` (one per tree) to `docs`, computed from the full `text`."""
        shingle_size = self.shingle_words
        multipliers = (
            mix64(np.arange(1, self.trees * _FULL_DEPTH + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)

        def compute_paths(texts: pa.Array) -> tuple[list, list]:
            shingle_sets = _shingle_sets(texts, shingle_size)
            signatures = np.full(
                (len(shingle_sets), len(multipliers)),
                np.iinfo(np.uint32).max,
                np.uint32,
            )
            for signature, shingles in zip(signatures, shingle_sets):
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    hashes = (
                        shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                            np.uint32
                        )
                        * multipliers
                    )
                    np.minimum(signature, hashes.min(axis=0), out=signature)
            return [*map(len, shingle_sets)], list(
                _minhash_paths(signatures.reshape(len(shingle_sets), -1, _FULL_DEPTH))
            )

        return append_batch_columns(
            docs, "text", "n_shingles long, paths array<long>", compute_paths
        )

    def with_shingles(self, docs: DataFrame) -> DataFrame:
        """Add `shingles` to `docs`: the full shingle set of each `text`, as 64-bit hashes."""
        shingle_size = self.shingle_words
        return append_batch_columns(
            docs,
            "text",
            "shingles array<long>",
            lambda texts: [_shingle_sets(texts, shingle_size)],
        )

    def shared_entries(self, texts: DataFrame) -> DataFrame:
        """Explode `paths` into (`tree`, `root`, `path`, `node`) rows, keeping root buckets with multiple nodes."""
        entries = texts.selectExpr("node", "posexplode(paths) AS (tree, path)")
        entries = entries.withColumn("root", F.shiftright("path", _TAIL_BITS))
        shared_buckets = (
            entries.groupBy("tree", "root").count().where("count > 1").drop("count")
        )
        return join_lookup(entries, shared_buckets, ["tree", "root"])

    def nearest_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each node with its top neighbours by common prefix length summed over all trees, as (`a`, `b`)."""
        sorted_entries = entries.repartitionByRange(
            "tree", "path", "node"
        ).sortWithinPartitions("tree", "path", "node")
        find_adjacent_pairs = partial(
            _adjacent_candidate_pairs, region_size=self.region_size
        )
        adjacent_pairs = sorted_entries.drop("root").mapInArrow(
            find_adjacent_pairs, "a long, b long, depth long"
        )
        scored_pairs = adjacent_pairs.groupBy("a", "b").agg(
            F.sum("depth").alias("depth")
        )
        symmetric_pairs = scored_pairs.selectExpr(
            "stack(2, a, b, b, a) AS (node, other)", "depth"
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("depth"), "other")
        )
        nearest = symmetric_pairs.withColumn("rank", rank).where(
            F.col("rank") <= self.neighbours
        )
        return nearest.selectExpr(
            "least(node, other) AS a", "greatest(node, other) AS b"
        ).distinct()


def _adjacent_candidate_pairs(
    batches: Iterator[pa.RecordBatch], region_size: int
) -> Iterator[pa.RecordBatch]:
    """Pair adjacent sorted entries in the same region, i.e. the shortest prefix with at most `region_size` entries."""
    for batch in filter(len, batches):
        tree, path, node = (batch[name].to_numpy() for name in ("tree", "path", "node"))
        common_depth = np.zeros(len(node) - 1, np.int64)
        required_depth = np.full(len(node) - 1, _ROOT_DEPTH)
        for depth in range(_ROOT_DEPTH, _FULL_DEPTH + 1):
            same_prefix = (np.diff(tree) == 0) & (
                np.diff(path >> (_FULL_DEPTH - depth) * _LABEL_BITS) == 0
            )
            common_depth[same_prefix], region_ids = depth, np.cumsum(
                np.append(False, ~same_prefix)
            )
            required_depth += np.bincount(region_ids)[region_ids[1:]] > region_size
        is_candidate = common_depth >= np.minimum(required_depth, _FULL_DEPTH)
        pairs = np.sort([node[:-1][is_candidate], node[1:][is_candidate]], axis=0)
        yield pa.record_batch(
            {"a": pairs[0], "b": pairs[1], "depth": common_depth[is_candidate]}
        )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words, word_indices, offsets = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64
    )[word_indices]
    hashes_by_width = [hashes[:0], hashes]
    for width in range(1, shingle_size):
        hashes_by_width.append(mix64(hashes_by_width[-1][:-1]) + hashes[width:])
    widths = np.minimum(np.diff(offsets), shingle_size)
    bounds = zip(
        widths.tolist(), offsets[:-1].tolist(), (offsets[1:] - widths + 1).tolist()
    )
    return [
        _distinct(hashes_by_width[width][start:end].view(np.int64))
        for width, start, end in bounds
    ]


def _minhash_paths(signatures: np.ndarray) -> np.ndarray:
    paths = np.zeros(signatures.shape[:2], np.uint64)
    levels = np.moveaxis(signatures.astype(np.uint64), 2, 0)
    for values in levels[:_ROOT_DEPTH]:
        paths = mix64(paths + values)
    for values in levels[_ROOT_DEPTH:]:
        paths = (paths << _LABEL_BITS) | (mix64(values) >> (64 - _LABEL_BITS))
    return paths.view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
