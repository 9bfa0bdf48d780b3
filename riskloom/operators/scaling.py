"""Per-feature training statistics, and the scaling, imputation and train/test checks that use them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from riskloom.functions.numeric import finite
from riskloom.functions.sql import array_of, literal, aliased_columns, quoted, sum_of
from riskloom.session import checkpoint_frame

# Aggregates over the `value` column. Constant features get a standard deviation of 1, so they are only centred.
SCALER_STATISTICS = {
    "n_values": "count(value)",
    "n_missing": "count(*) - count(value)",
    "mean": "if(min(value) = max(value), min(value), avg(value))",
    "deviation": "if(min(value) = max(value), 1D, stddev_pop(value))",
}


def standardise_expr(value_expr: str, mean: float | None, stddev: float | None) -> str:
    """Build the expression (value - mean) / stddev, which is null for a feature without statistics."""
    return f"(double({value_expr}) - {literal(mean)}) / {literal(stddev or 1.0)}"


def unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot features to `feature_no`, `feature_name` and `value` (null if non-finite), keeping `passthrough_cols`."""
    struct_exprs = (
        f"struct({feature_no} AS feature_no, {literal(name)} AS feature_name, double({quoted(name)}) AS value)"
        for feature_no, name in enumerate(feature_cols, start=1)
    )
    unpivoted_df = df.selectExpr(*passthrough_cols, f"inline({array_of(struct_exprs)})")
    return unpivoted_df.selectExpr(
        *passthrough_cols, "feature_no", "feature_name", f"{finite('value')} AS value"
    )


def aggregate_by_feature(
    df: DataFrame,
    feature_cols: Sequence[str],
    aggregates: Mapping[str, str],
    *passthrough_cols: str,
) -> DataFrame:
    """Compute `aggregates` over each feature's `value`. For empty input, counts are 0 and other results are null."""
    stats_df = (
        unpivot_features(df, feature_cols, *passthrough_cols)
        .groupBy("feature_no")
        .agg(*aliased_columns(**aggregates))
    )
    return reindex_by_feature(stats_df, feature_cols)


def reindex_by_feature(stats_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Join feature names to `stats_df` on `feature_no`, adding a row with zero counts for each missing feature."""
    names_df = stats_df.sparkSession.range(
        1, len(feature_cols) + 1, numPartitions=1
    ).selectExpr(
        "int(id) AS feature_no",
        f"element_at({literal(feature_cols)}, int(id)) AS feature_name",
    )
    count_cols = [name for name, data_type in stats_df.dtypes if data_type == "bigint"]
    return names_df.join(stats_df, "feature_no", "left").fillna(0, count_cols)


def fit_scaler(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's counts, mean and population standard deviation over its finite values in `df`."""
    return aggregate_by_feature(df, feature_cols, SCALER_STATISTICS)


def apply_scaler(df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    """Replace the feature columns listed in the fitted `scaler_df` with a `features` array of scaled values."""
    feature_stats = _collect_in_feature_order(scaler_df)
    scaled_exprs = (
        standardise_expr(finite(quoted(row.feature_name)), row.mean, row.deviation)
        for row in feature_stats
    )
    return df.selectExpr("*", f"{array_of(scaled_exprs)} AS features").drop(
        *(row.feature_name for row in feature_stats)
    )


def fit_imputer(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's `fill` value, and set `has_indicator` if it has missing values in `df`.

    The fill value is below the observed minimum, so a single tree split can separate imputed rows from the rest.
    """
    stats_df = aggregate_by_feature(
        df,
        feature_cols,
        {"lowest": "min(value)", "n_missing": SCALER_STATISTICS["n_missing"]},
    )
    imputer_cols = aliased_columns(
        fill="coalesce(lowest - 1, 0)", has_indicator="n_missing > 0"
    )
    return stats_df.select("feature_no", "feature_name", *imputer_cols)


def apply_imputer(df: DataFrame, imputer_df: DataFrame) -> DataFrame:
    """Replace the feature columns with imputed `features`, their `missing_flags` and the count `n_filled`."""
    imputer_rows = _collect_in_feature_order(imputer_df)
    value_exprs = [finite(quoted(row.feature_name)) for row in imputer_rows]
    missing_exprs = [f"int({value} IS NULL)" for value in value_exprs]
    flags_expr = array_of(
        flag for flag, row in zip(missing_exprs, imputer_rows) if row.has_indicator
    )
    imputed_cols = aliased_columns(
        features=array_of(
            f"coalesce({value}, {literal(row.fill)})"
            for value, row in zip(value_exprs, imputer_rows)
        ),
        missing_flags=f"cast({flags_expr} AS array<int>)",
        n_filled=sum_of(missing_exprs),
    )
    return df.select("*", *imputed_cols).drop(
        *(row.feature_name for row in imputer_rows)
    )


def compare_splits(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compare each feature's missing count, mean and stddev by split, and count test values outside the train range."""

    def build_summary_aggs(split: str) -> dict[str, str]:
        return {
            f"{split}_values": SCALER_STATISTICS["n_values"],
            f"{split}_missing": SCALER_STATISTICS["n_missing"],
            f"{split}_mean": "avg(value)",
            f"{split}_deviation": "stddev_pop(value)",
        }

    range_aggs = {"train_min": "min(value)", "train_max": "max(value)"}
    train_stats_df = checkpoint_frame(
        aggregate_by_feature(
            df.where("split = 'train'"),
            feature_cols,
            build_summary_aggs("train") | range_aggs,
        )
    )
    train_stats = _collect_in_feature_order(train_stats_df)
    min_expr, max_expr = (
        f"element_at({literal(row[bound] for row in train_stats)}, feature_no)"
        for bound in range_aggs
    )
    out_of_range_agg = {
        "test_outside": f"count_if(value < {min_expr} OR value > {max_expr})"
    }
    test_stats_df = aggregate_by_feature(
        df.where("split = 'test'"),
        feature_cols,
        build_summary_aggs("test") | out_of_range_agg,
    )
    return train_stats_df.join(test_stats_df, ["feature_no", "feature_name"]).drop(
        "feature_no"
    )


def _collect_in_feature_order(stats_df: DataFrame) -> list[Row]:
    """Collect statistics sorted by `feature_no`. With one row per feature column, they are safe to collect."""
    return sorted(stats_df.collect(), key=lambda row: row.feature_no)
