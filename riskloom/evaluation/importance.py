"""Permutation importance: the increase in model loss when one feature's values are permuted across rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.evaluation.reports import ROW_LOG_LOSS
from riskloom.functions.numeric import finite
from riskloom.functions.sql import array_of, literal, aliased_columns, quoted
from riskloom.operators.examples import Examples
from riskloom.operators.ordered import with_row_number
from riskloom.schema import LABEL, SEED
from riskloom.session import checkpoint_frame
from riskloom.settings import SHUFFLE_PARTITIONS


def permuted_test_rows(examples: Examples, seed: int = SEED) -> DataFrame:
    """Return each test row unchanged (`feature_no` 0), plus one copy per feature with that feature permuted.

    The permutation is a cyclic shift in seeded order: each row takes the next row's value, so every value is used
    exactly once.
    """
    n_rows = examples.count("test")
    keys = ", ".join(map(quoted, examples.keys))
    seeded_order = f"struct(xxhash64({seed}, {keys}), {keys})"
    numbered_rows = checkpoint_frame(
        with_row_number(
            examples.rows("test"), ["split"], seeded_order, largest_group=n_rows
        )
    )
    shifted_rows = numbered_rows.selectExpr(
        f"if(position = 1, {n_rows}L, position - 1) AS position", "features AS borrowed"
    )
    feature_exprs = (
        f"if(feature_no = {i + 1}, get(borrowed, {i}), get(features, {i}))"
        for i in range(examples.width)
    )
    # Each joined row is scored many times, so fix the partition count instead of letting AQE coalesce by size.
    num_partitions = SHUFFLE_PARTITIONS.of(numbered_rows.sparkSession)
    return (
        numbered_rows.repartition(num_partitions, "position")
        .join(shifted_rows.hint("merge"), "position")
        .selectExpr("*", f"explode(sequence(0, {examples.width})) AS feature_no")
        .select(
            LABEL,
            "position",
            "feature_no",
            *aliased_columns(features=array_of(feature_exprs)),
        )
    )


def loss_increases(scores: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute the increase in balanced log loss per `model_id` and feature from `scores` on `permuted_test_rows`.

    `n_unscored` counts how many of the `n_rows` a faulty model failed to score. If the permutation changes which
    rows are unscored, the losses are not comparable, so the increase and rank are null. Each model has one row per
    feature, so window partitions stay small.
    """
    row_losses = scores.selectExpr(
        "*", f"nvl2({finite('score')}, {ROW_LOG_LOSS}, NULL) AS loss"
    )
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        n_unscored="count_if(loss IS NULL)",
        unscored_rows="bit_xor(nvl2(loss, 0L, xxhash64(position)))",
        permuted_loss=" + ".join(
            f"avg(if({LABEL} = {label}, loss, NULL)) / 2" for label in (0, 1)
        ),
    )
    baseline = "max(if(feature_no = 0, struct(permuted_loss, unscored_rows), NULL)) OVER (PARTITION BY model_id)"
    increase = "if(unscored_rows = intact.unscored_rows, permuted_loss - intact.permuted_loss, NULL)"
    rank = "rank() OVER (PARTITION BY model_id ORDER BY loss_increase DESC)"
    return (
        row_losses.groupBy("model_id", "feature_no")
        .agg(*agg_exprs)
        .selectExpr("*", f"{baseline} AS intact")
        .where("feature_no > 0")
        .selectExpr("*", f"{increase} AS loss_increase")
        .selectExpr(
            "model_id",
            f"element_at({literal(feature_names)}, feature_no) AS feature_name",
            "n_rows",
            "n_unscored",
            "intact.permuted_loss AS intact_loss",
            "permuted_loss",
            "loss_increase",
            f"nvl2(loss_increase, {rank}, NULL) AS feature_rank",
        )
    )
