"""Class weights that correct for class imbalance, since defaults are rare."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, aliased_columns
from riskloom.schema import LABEL

FIXED_WEIGHTS = {0: 1.0, 1: 7.0}


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return weights that balance the observed classes, scaled so the sample weights sum to the row count."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def ratio_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return weights that balance the classes, scaled so each majority class row has weight 1."""
    return {label: max(counts.values()) / count for label, count in counts.items()}


WEIGHTINGS = {
    "balanced": balanced_weights,
    "ratio": ratio_weights,
    "fixed": lambda counts: FIXED_WEIGHTS,
}


def class_weight_expr(weights: Mapping[int, float]) -> str:
    """Build a SQL expression that maps a row's binary label to its class weight."""
    return (
        f"double(if({LABEL} = 1, {literal(weights.get(1))}, {literal(weights.get(0))}))"
    )


def with_sample_weights(df: DataFrame) -> DataFrame:
    """Add `balanced_weight`, `ratio_weight` and `fixed_weight`, fitted on `df`. Labels must be 0 or 1."""
    counts = dict(df.groupBy(LABEL).count().collect())
    weight_exprs = {
        f"{name}_weight": class_weight_expr(weight_fn(counts))
        for name, weight_fn in WEIGHTINGS.items()
    }
    return df.select("*", *aliased_columns(**weight_exprs))
