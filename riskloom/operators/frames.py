"""General-purpose DataFrame helpers."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import aliased_columns, quoted, struct_of
from riskloom.settings import ROWS_PER_TASK


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Using Arrow embeds them in the plan, avoiding Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as a model, to Arrow. Raise ValueError if it has more than `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return table


def collect_single_row(df: DataFrame) -> dict:
    """Collect the row of a single-group aggregate as a dict, which is empty if the group had no rows."""
    rows = df.collect()
    return rows[0].asDict() if rows else {}


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_cols` for each key. Map-side aggregation makes this safe for hot keys."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        *aliased_columns(
            _row=f"max_by({struct_of(value_cols)}, {struct_of(order_cols)})"
        )
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and averages at most `ROWS_PER_TASK` rows per partition."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK.of(spark)),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by `keys` ahead of a grouping, window or join. If `num_partitions` is None, leave it to Spark.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partitions, so its tasks can take
    far more memory to sort than their size suggests.
    """
    return df.repartition(num_partitions, *map(quoted, keys)) if num_partitions else df


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores. Larger inputs are unchanged."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the small partitions left by a selective filter, to avoid writing many small files."""
    return df.hint("rebalance")


def checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of the rows, used to check whether earlier results are still valid."""
    count, hash_sum = df.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(28, 0)))"
    ).first()
    return f"{count}:{hash_sum}"
