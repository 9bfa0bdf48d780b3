"""Deterministic stratified splits with exact sizes.

Rows are ordered by a seeded hash of their key, and each label's rows are split at exact ranks. The ranks are
located with a histogram of the hash, so only the keys in boundary buckets are sorted and no full rows are
shuffled. The functions read their input three times; pass a scan or a checkpoint whose `keys` are unique and whose
labels are not null.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import is_one_of, literal, aliased_columns, quoted
from riskloom.operators.ordered import with_row_number
from riskloom.schema import LABEL, SEED

TEST_FRACTION = Fraction(1, 5)

_BUCKET_BITS = 8

BoundaryRanksFunction = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def allocate_train_counts(
    counts: Mapping[int, int], holdout_fraction: Fraction
) -> dict[int, int]:
    """Allocate training row counts to labels proportionally, using the largest remainder method."""
    n_total = sum(counts.values())
    n_train = n_total - ceil(n_total * holdout_fraction)
    train_counts = {
        label: n_train * count // n_total for label, count in counts.items()
    }
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(n_train * counts[label] % n_total), label)
    )
    for label in labels_by_remainder[: n_train - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def build_holdout_condition(
    df: DataFrame,
    keys: Sequence[str],
    fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> str:
    """Build a SQL condition that selects `fraction` of the rows, rounded up and stratified by label."""

    def get_train_boundaries(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [n_train]
            for label, n_train in allocate_train_counts(counts, fraction).items()
        }

    return f"({_split_index_expr(df, keys, seed, get_train_boundaries)} > 0)"


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Set `split` to 'test' for exactly `test_fraction` of the rows, rounded up, and to 'train' for the rest."""
    return df.withColumn(
        "split",
        F.expr(
            f"if({build_holdout_condition(df, keys, test_fraction, seed)}, 'test', 'train')"
        ),
    )


def stratified_folds(
    df: DataFrame, keys: Sequence[str], folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add `fold_no` from 1 to `folds`; within each label, fold sizes differ by at most one."""

    def get_fold_boundaries(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [count * fold // folds for fold in range(1, folds)]
            for label, count in counts.items()
        }

    return df.withColumn(
        "fold_no",
        F.expr(f"1 + {_split_index_expr(df, keys, seed, get_fold_boundaries)}"),
    )


def _split_index_expr(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    get_boundary_ranks: BoundaryRanksFunction,
) -> str:
    """Build an expression counting the boundaries before a row, given the ranks after which each label is split."""
    key_list = ", ".join(map(quoted, keys))
    hash_expr = f"xxhash64({literal(seed)}, {key_list})"
    sort_key = f"struct({hash_expr}, {key_list})"
    hashed_df = df.select(
        LABEL,
        *aliased_columns(
            bucket=f"shiftright({hash_expr}, {64 - _BUCKET_BITS})", lot=sort_key
        ),
    )

    histogram: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for label, bucket, size in sorted(
        zip(*hashed_df.groupBy(LABEL, "bucket").count().toArrow().to_pydict().values())
    ):
        histogram[label].append((bucket, size))
    ranks = get_boundary_ranks(
        {
            label: sum(size for _, size in buckets)
            for label, buckets in histogram.items()
        }
    )
    boundaries = [
        (label, *_locate_rank(histogram[label], rank))
        for label in histogram
        for rank in ranks[label]
    ]
    if not boundaries:
        return "0"

    boundary_buckets_df = hashed_df.where(
        is_one_of("bucket", {bucket for _, bucket, _ in boundaries})
    )
    max_bucket_size = max(size for buckets in histogram.values() for _, size in buckets)
    ranked_df = with_row_number(
        boundary_buckets_df,
        [LABEL, "bucket"],
        "lot",
        "place",
        largest_group=max_bucket_size,
    )
    candidate_rows = ranked_df.where(
        is_one_of("place", {position for _, _, position in boundaries})
    ).collect()
    sort_key_type = dict(hashed_df.dtypes)["lot"]
    boundary_keys = {
        (
            row[LABEL],
            row.bucket,
            row.place,
        ): f"cast(struct({', '.join(map(literal, row.lot))}) AS {sort_key_type})"
        for row in candidate_rows
    }
    past_boundary_exprs = [
        (
            f"{sort_key} > {boundary_keys[boundary]}"
            if boundary in boundary_keys
            else "true"
        )
        for boundary in boundaries
    ]
    return " + ".join(
        f"int({LABEL} = {boundary[0]} AND {condition})"
        for boundary, condition in zip(boundaries, past_boundary_exprs)
    )


def _locate_rank(buckets: Sequence[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the bucket containing `rank` and the position within it. Rank 0 gives position 0, before every row."""
    cumulative_counts = list(accumulate(size for _, size in buckets))
    index = bisect_left(cumulative_counts, rank)
    bucket, size = buckets[index]
    return bucket, rank - (cumulative_counts[index] - size)
