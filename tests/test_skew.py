"""Test that skew-handling operators return exact results and distribute rows across partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import partials
from riskloom.operators.frames import checksum, latest_per_key, create_local_df
from riskloom.operators.ordered import (
    with_window_aggregates,
    group_sum,
    running_min,
    running_sum,
)
from riskloom.operators.skew import find_skewed_groups, fits_broadcast, join_lookup
from riskloom.settings import BROADCAST_THRESHOLD_BYTES, SKEW_THRESHOLD_ROWS
from tests.support import assert_same_rows, rows_of, session_settings

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Yield a 16-partition DataFrame with two thirds of its rows in one group, half of which share a sort key."""
    settings = {
        SKEW_THRESHOLD_ROWS.key: "1600",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "id",
            "if(id % 3 < 2, 'hot', nullif(string(id % 50), '0')) AS name",
            "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS key",
            "pmod(hash(id, 1), 9999) AS value",
        )


def max_partition_fraction(df):
    return (
        np.bincount(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        ).max()
        / NUM_ROWS
    )


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_skew_aware_aggregates_match_native_windows(skewed, direction):
    aggregates = [
        running_sum("so_far", "value"),
        running_min("least", "value"),
        group_sum("total", "value"),
    ]
    actual_df = with_window_aggregates(
        skewed, ["name"], "key", aggregates, descending=direction == "DESC"
    )
    over_clause = f"OVER (PARTITION BY name ORDER BY key {direction})"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(value) {over_clause} AS so_far",
        f"min(value) {over_clause} AS least",
        "sum(value) OVER (PARTITION BY name) AS total",
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    assert max_partition_fraction(actual_df) < 0.2 < max_partition_fraction(expected_df)


def test_merge_ties_preaggregates_hot_key_before_shuffle(skewed):
    df = skewed.drop("id")
    aggregates = [running_sum("so_far", "value"), group_sum("total", "value")]
    merged_df, unmerged_df = (
        with_window_aggregates(df, ["name"], "key", aggregates, merge_ties=merge)
        for merge in (True, False)
    )
    assert merged_df.where("name = 'hot' AND key = 500").count() == 1
    per_key_dfs = (
        result_df.groupBy("name", "key", "so_far", "total").sum("value")
        for result_df in (merged_df, unmerged_df)
    )
    assert_same_rows(*map(rows_of, per_key_dfs))


def test_window_aggregates_scale_to_thousands_of_slices(spark):
    df = spark.range(40_000).selectExpr("0 AS name", "id AS key", "1 AS value")
    with session_settings(
        spark, {SKEW_THRESHOLD_ROWS.key: "16", "spark.sql.shuffle.partitions": "2500"}
    ):
        result_df = with_window_aggregates(
            df, ["name"], "key", [running_sum("so_far", "value")], merge_ties=True
        )
        assert (
            result_df.where("so_far = key + 1").count() == result_df.count() == 40_000
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_avoids_partition_skew(spark, skewed, how):
    lookup_df = skewed.where("name <> '2'").groupBy("name").count()
    with session_settings(spark, {BROADCAST_THRESHOLD_BYTES.key: "0"}):
        joined_df = join_lookup(skewed, lookup_df, ["name"], how)
    assert_same_rows(rows_of(joined_df), rows_of(skewed.join(lookup_df, "name", how)))
    assert max_partition_fraction(joined_df) < 0.2


def test_skewed_null_key_is_distributed_across_partitions(spark, skewed):
    df = skewed.withColumn(
        "name", F.expr("if(name = 'hot', NULL, coalesce(name, 'other'))")
    )
    actual_df = with_window_aggregates(
        df, ["name"], "key", [running_sum("so_far", "value")]
    )
    expected_df = df.selectExpr(
        "*", "sum(value) OVER (PARTITION BY name ORDER BY key) AS so_far"
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    with session_settings(spark, {BROADCAST_THRESHOLD_BYTES.key: "0"}):
        joined_df = join_lookup(df, df.groupBy("name").count(), ["name"], "left")
    assert joined_df.where("count IS NULL").count() == 2 * NUM_ROWS // 3
    assert (
        max(max_partition_fraction(actual_df), max_partition_fraction(joined_df)) < 0.2
    )


def test_skewed_window_aggregation_scans_input_three_times(spark, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = skewed.mapInArrow(count_rows, skewed.schema).drop("id")
    result_df = with_window_aggregates(
        df, ["name"], "key", [running_sum("n", "value")], merge_ties=True
    )
    assert len(rows_of(result_df)) < NUM_ROWS and rows_read.value == 3 * NUM_ROWS


def test_only_groups_above_threshold_are_skewed(skewed):
    assert [
        row.name for row in find_skewed_groups(skewed, ["name"]).groups.collect()
    ] == ["hot"]
    assert find_skewed_groups(skewed.where("name <> 'hot'"), ["name"]) is None


@pytest.mark.parametrize(
    "wide", ["repeat('x', 2000)", "array_repeat(0D, 250)", "struct(repeat('x', 2000))"]
)
def test_broadcast_size_is_measured_in_bytes_not_rows(spark, wide):
    with session_settings(spark, {BROADCAST_THRESHOLD_BYTES.key: "10000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(10).selectExpr("id", f"{wide} AS wide"))


def test_array_aggregator_merges_partials_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 2)
    aggregator = partials.ArrayAggregator(
        spark.range(100, numPartitions=7).where("id >= 20")
    )
    total = aggregator.aggregate(
        np.zeros(3, np.int64), lambda batch: np.bincount(batch["id"].to_numpy() % 3)
    )
    assert total.tolist() == np.bincount(np.arange(20, 100) % 3).tolist()


def test_latest_per_key_preserves_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", None, 5, "undated"),
        (None, 1, 1, "x"),
    ]
    df = create_local_df(spark, rows, "key string, day int, number int, note string")
    assert set(latest_per_key(df, ["key"], ["day", "number"]).collect()) == {
        rows[2],
        rows[4],
    }


def test_checksum_depends_on_content_not_row_order(spark):
    df = spark.range(50)
    assert checksum(df) == checksum(df.repartition(3)) != checksum(spark.range(1, 51))
