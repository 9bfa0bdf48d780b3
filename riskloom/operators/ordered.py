"""Exact running aggregates over groups of any size.

A window function sorts each group in a single task. Here, a skewed group is first range-partitioned into slices
at boundaries sampled from its sort key. Each slice runs its own window, then applies an offset from the preceding
slices. Rows equal to a boundary, however many, need no sorting: they are aggregated before the shuffle and take
their result from the offset alone, so they can be salted or merged. Sampling affects slice balance, never results.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aliased_columns, quoted
from riskloom.operators.frames import repartition_by_keys
from riskloom.operators.skew import (
    find_skewed_groups,
    broadcast_join_groups,
    get_skew_sample_fraction,
)
from riskloom.schema import SEED
from riskloom.session import cached, checkpoint_frame
from riskloom.settings import SKEW_THRESHOLD_ROWS

_SAMPLES_PER_SLICE = 32

# Slice 2n holds the keys between boundaries n and n + 1; slice 2n - 1 holds the keys equal to boundary n.
_IS_BOUNDARY_SLICE = "_slice % 2 = 1"

_CUMULATIVE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowAggregate(NamedTuple):
    """An output column that aggregates `value` with `fold` (sum or min), cumulatively or over the whole group."""

    name: str
    fold: str
    value: str
    whole_group: bool = False


def running_sum(output_col: str, value_expr: str) -> WindowAggregate:
    """Define a cumulative sum of `value_expr` that includes the current row and its ties."""
    return WindowAggregate(output_col, "sum", value_expr)


def running_min(output_col: str, value_expr: str) -> WindowAggregate:
    """Define a cumulative minimum of `value_expr` that includes the current row and its ties."""
    return WindowAggregate(output_col, "min", value_expr)


def group_sum(output_col: str, value_expr: str) -> WindowAggregate:
    """Define a sum of `value_expr` over the row's whole group."""
    return WindowAggregate(output_col, "sum", value_expr, whole_group=True)


def with_window_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: str,
    aggregates: Sequence[WindowAggregate],
    descending: bool = False,
    largest_group: int | None = None,
    merge_ties: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add `aggregates` over a window partitioned by `group_cols` and ordered by the non-null expression `sort_key`.

    `df` is read several times, so it should be a scan or a checkpoint. Passing the row count of the
    `largest_group` can skip the skew detection pass. With `merge_ties`, the rows of a hot sort key are summed into
    one row and never shuffled; `df` must then contain only `group_cols`, the sort key and the aggregated values.
    `tasks` sets the number of partitions used for sorting.
    """
    group_cols = list(group_cols)
    direction = "DESC" if descending else "ASC"
    order_by = f"{sort_key} {direction}"
    is_within_threshold = (
        largest_group is not None
        and largest_group <= SKEW_THRESHOLD_ROWS.of(df.sparkSession)
    )
    boundaries = (
        None
        if is_within_threshold
        else _sample_slice_boundaries(df, group_cols, sort_key)
    )
    if boundaries is None:
        return with_small_group_aggregates(
            repartition_by_keys(df, group_cols, tasks), group_cols, order_by, aggregates
        )

    agg_cols = aliased_columns(
        _key=f"any_value({sort_key})",
        **{agg.name: f"{agg.fold}({agg.value})" for agg in aggregates},
    )
    sliced_df = _with_slice_id(df, boundaries, group_cols, sort_key)
    totals_df = (
        sliced_df.where("_cuts IS NOT NULL")
        .groupBy(*group_cols, "_slice")
        .agg(*agg_cols)
    )
    salted_df = sliced_df.select(
        *df.columns,
        "_slice",
        *aliased_columns(
            _salt=f"if({_IS_BOUNDARY_SLICE}, 1 + spark_partition_id(), 0)"
        ),
    )
    if merge_ties:
        totals_df = checkpoint_frame(totals_df)
        merged_row_cols = aliased_columns(
            _salt="0",
            **{sort_key: "_key"},
            **{agg.value: agg.name for agg in aggregates},
        )
        # Filter on the salt: a filter on the slice is pushed down into the binary search, doubling in size at each step.
        salted_df = salted_df.where("_salt = 0").unionByName(
            totals_df.where(_IS_BOUNDARY_SLICE).select(
                *group_cols, "_slice", *merged_row_cols
            )
        )

    partition_cols = [*group_cols, "_slice", "_salt"]
    window_exprs = {
        agg.name: _window_expr(
            agg,
            f"if({_IS_BOUNDARY_SLICE}, NULL, {agg.value})",
            partition_cols,
            order_by,
        )
        for agg in aggregates
    }
    offsets_df = _compute_slice_offsets(totals_df, group_cols, aggregates, direction)
    joined_df = broadcast_join_groups(
        repartition_by_keys(salted_df, partition_cols, tasks).select(
            "*", *aliased_columns(**window_exprs)
        ),
        offsets_df,
        [*group_cols, "_slice"],
    )
    return joined_df.select(
        *df.columns,
        *aliased_columns(**{agg.name: _apply_offset_expr(agg) for agg in aggregates}),
    )


def with_small_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    aggregates: Sequence[WindowAggregate],
) -> DataFrame:
    """Add `aggregates` using a regular window sorted by `order_by`, for groups whose size is known to be bounded."""
    return df.select(
        "*",
        *aliased_columns(
            **{
                agg.name: _window_expr(agg, agg.value, group_cols, order_by)
                for agg in aggregates
            }
        ),
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: str,
    output_col: str = "position",
    largest_group: int | None = None,
) -> DataFrame:
    """Add a one-based row number within each group, ordered by the unique expression `sort_key`."""
    return with_window_aggregates(
        df,
        group_cols,
        sort_key,
        [running_sum(output_col, "1")],
        largest_group=largest_group,
    )


def with_bucket_index(
    df: DataFrame,
    boundaries_expr: str,
    value_expr: str,
    max_boundaries: int,
    output_col: str,
) -> DataFrame:
    """Add the number of elements in the ascending array `boundaries_expr` that are <= `value_expr`.

    The array must have at most `max_boundaries` elements. The binary search uses one projection per step,
    which keeps it in generated code.
    """
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        step = 1 << power
        df = df.withColumn(
            output_col,
            F.expr(
                f"{output_col} + if(get({boundaries_expr}, {output_col} + {step - 1}) <= {value_expr}, {step}, 0)"
            ),
        )
    return df


def _sample_slice_boundaries(
    df: DataFrame, group_cols: list[str], sort_key: str
) -> pa.Table | None:
    """Find skewed groups and their boundaries (`_cuts`) from one sample. Shuffle partitions bound the result size."""
    fraction = get_skew_sample_fraction(df.sparkSession)
    with cached(
        df.select(*group_cols, *aliased_columns(_key=sort_key)).sample(fraction, SEED)
    ) as sample_df:
        skewed = find_skewed_groups(sample_df, group_cols, fraction)
        if skewed is None:
            return None
        stride = min(_SAMPLES_PER_SLICE, skewed.slice_rows)
        subsample_df = sample_df.sample(
            min(1.0, stride / skewed.slice_rows / fraction), SEED + 1
        )
        boundaries_expr = f"array_distinct(filter(sort_array(collect_list(_key)), (value, i) -> (i + 1) % {stride} = 0))"
        return (
            broadcast_join_groups(subsample_df, skewed.groups, group_cols, "inner")
            .groupBy(*group_cols)
            .agg(*aliased_columns(_cuts=boundaries_expr))
            .toArrow()
        )


def _with_slice_id(
    df: DataFrame, boundaries: pa.Table, group_cols: list[str], sort_key: str
) -> DataFrame:
    """Add each row's `_slice` and its group's `_cuts`. Non-skewed groups have no boundaries and use only slice 0."""
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py() or 0
    joined_df = broadcast_join_groups(
        df, df.sparkSession.createDataFrame(boundaries), group_cols
    )
    bucketed_df = with_bucket_index(
        joined_df, "_cuts", sort_key, max_boundaries, "_reached"
    )
    return bucketed_df.select(
        "*",
        *aliased_columns(
            _slice=f"2 * _reached - int({sort_key} <=> get(_cuts, _reached - 1))"
        ),
    )


def _window_expr(
    agg: WindowAggregate,
    value_expr: str,
    partition_cols: Sequence[str],
    order_by: str,
    frame: str = _CUMULATIVE_FRAME,
) -> str:
    window_spec = f"PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY {order_by} {_UNBOUNDED_FRAME if agg.whole_group else frame}"
    return f"{agg.fold}({value_expr}) OVER ({window_spec})"


def _compute_slice_offsets(
    totals_df: DataFrame,
    group_cols: list[str],
    aggregates: Sequence[WindowAggregate],
    direction: str,
) -> DataFrame:
    """Compute offsets from per-slice totals: the part of each aggregate not covered by the slice's own window."""

    def build_offset_expr(agg: WindowAggregate) -> str:
        inclusive_expr, exclusive_expr = (
            _window_expr(agg, agg.name, group_cols, f"_slice {direction}", frame)
            for frame in (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
        )
        return f"if({_IS_BOUNDARY_SLICE}, {inclusive_expr}, {exclusive_expr})"

    offset_cols = aliased_columns(
        **{f"_carry_{agg.name}": build_offset_expr(agg) for agg in aggregates}
    )
    return totals_df.select(*group_cols, "_slice", *offset_cols)


def _apply_offset_expr(agg: WindowAggregate) -> str:
    partial_col = agg.name
    offset_col = f"_carry_{agg.name}"
    if agg.whole_group:
        return f"coalesce({offset_col}, {partial_col})"
    return (
        f"least({partial_col}, {offset_col})"
        if agg.fold == "min"
        else f"coalesce({partial_col} + {offset_col}, {partial_col}, {offset_col})"
    )
