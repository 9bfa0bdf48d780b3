"""Detect skewed keys that have too many rows for one task, and keep joins on them balanced."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
)

from riskloom.functions.sql import literal, aliased_columns, quoted, sum_of
from riskloom.operators.frames import repartition_by_keys, latest_per_key
from riskloom.schema import SEED
from riskloom.session import checkpoint_frame
from riskloom.settings import (
    BROADCAST_THRESHOLD_BYTES,
    SKEW_THRESHOLD_ROWS,
    SHUFFLE_PARTITIONS,
)

_SLICES_PER_PARTITION = 4
_MIN_SLICE_BUDGET = 1024
_MIN_SLICES_PER_GROUP = 16
_SAMPLES_PER_SKEWED_GROUP = 512


class SkewedGroups(NamedTuple):
    """Groups to split into slices of about `slice_rows` rows; `groups` holds their keys and slice count `_slices`."""

    groups: DataFrame
    slice_rows: int


def get_skew_sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to reliably detect every skewed group."""
    return min(1.0, _SAMPLES_PER_SKEWED_GROUP / max(1, SKEW_THRESHOLD_ROWS.of(spark)))


def find_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], sample_fraction: float = 1.0
) -> SkewedGroups | None:
    """Return the groups that are too large for one task, or None if there are none. `df` may be a sample.

    The groups share a budget of a few slices per shuffle partition, so the result is small enough to broadcast
    regardless of data size. Only the largest groups are returned; a group dropped by that limit cannot exceed one slice.
    """
    spark = df.sparkSession
    skew_threshold = SKEW_THRESHOLD_ROWS.of(spark)
    slice_budget = max(
        _MIN_SLICE_BUDGET, _SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
    )
    counts_df = df.groupBy(*group_cols).agg(
        *aliased_columns(_rows=f"bigint(count(*) / {literal(sample_fraction)})")
    )
    largest_groups = (
        counts_df.where(f"_rows > {skew_threshold}")
        .orderBy(F.desc("_rows"))
        .limit(slice_budget)
        .toArrow()
    )
    if largest_groups.num_rows == 0:
        return None
    rows_per_slice = max(
        1,
        skew_threshold // _MIN_SLICES_PER_GROUP,
        sum(largest_groups["_rows"].to_pylist()) // slice_budget,
    )
    groups_df = spark.createDataFrame(largest_groups).select(
        *group_cols, *aliased_columns(_slices=f"ceil(_rows / {rows_per_slice})")
    )
    return SkewedGroups(groups_df, rows_per_slice)


def broadcast_join_groups(
    df: DataFrame, groups_df: DataFrame, group_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a bounded-size `groups_df` to `df`. The join is null-safe to match grouping semantics."""
    aliases = {name: f"_group_{i}" for i, name in enumerate(group_cols)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(
        F.broadcast(groups_df.withColumnsRenamed(aliases)), join_condition, how
    ).drop(*aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the session's `BROADCAST_THRESHOLD_BYTES`."""
    row_size_expr = sum_of(
        [
            "16L",
            *(
                _byte_size_expr(quoted(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )
    [(total_bytes,)] = df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()
    return total_bytes <= BROADCAST_THRESHOLD_BYTES.of(df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Inner, left or anti join `df`, whose keys may be skewed, to `lookup_df`, whose keys must not be.

    The lookup is computed once, measured, and broadcast if small enough. Otherwise, skewed keys are salted across
    several tasks and only their lookup rows are replicated. `tasks` sets the partition count for that shuffle.
    """
    join_keys = list(join_keys)
    lookup_df = checkpoint_frame(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    skewed = find_skewed_groups(df, join_keys)
    return (
        join_salted(df, lookup_df, join_keys, skewed, how, tasks)
        if skewed
        else _sort_merge_join(df, lookup_df, join_keys, how, tasks)
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    skewed: SkewedGroups,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting the `skewed` keys in `df` and replicating their lookup rows for every salt."""
    replicated_df = _with_salt(
        lookup_df, join_keys, skewed, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    )
    return _sort_merge_join(
        _salt_skewed_rows(df, join_keys, skewed),
        replicated_df,
        [*join_keys, "_salt"],
        how,
        tasks,
    ).drop("_salt")


def latest_per_key_high_cardinality(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], tasks: int
) -> DataFrame:
    """Run `latest_per_key` on a scan with mostly unique keys, where sorting whole input splits would remove few rows.

    Rows are shuffled first, then sorted in `tasks` partitions. Skewed keys are deduplicated per salt beforehand.
    """
    fraction = get_skew_sample_fraction(df.sparkSession)
    if skewed := find_skewed_groups(
        df.select(*keys).sample(fraction, SEED), keys, fraction
    ):
        salted_keys = [*keys, "_salt"]
        df = latest_per_key(
            repartition_by_keys(
                _salt_skewed_rows(df, keys, skewed), salted_keys, tasks
            ),
            salted_keys,
            order_cols,
        ).drop("_salt")
    return latest_per_key(repartition_by_keys(df, keys, tasks), keys, order_cols)


def _sort_merge_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    return repartition_by_keys(df, join_keys, tasks).join(
        repartition_by_keys(lookup_df, join_keys, tasks).hint("merge"), join_keys, how
    )


def _salt_skewed_rows(
    df: DataFrame, keys: Sequence[str], skewed: SkewedGroups
) -> DataFrame:
    # Hash the partition ID too, because hashing only the columns would give all exact duplicates the same salt.
    column_list = ", ".join(map(quoted, df.columns))
    return _with_salt(
        df,
        keys,
        skewed,
        f"pmod(xxhash64({column_list}, spark_partition_id()), coalesce(_slices, 1))",
    )


def _with_salt(
    df: DataFrame, keys: Sequence[str], skewed: SkewedGroups, salt_expr: str
) -> DataFrame:
    return (
        broadcast_join_groups(df, skewed.groups, keys)
        .withColumn("_salt", F.expr(salt_expr))
        .drop("_slices")
    )


def _byte_size_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, NumericType | BooleanType | DatetimeType):
        return "8L"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"(24L + 8L * coalesce(array_size({column}), 0))"
    return f"(16L + coalesce(octet_length(string({column})), 0))"
