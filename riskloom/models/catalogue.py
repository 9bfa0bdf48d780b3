"""Batch scoring with every model in a catalogue (the `saved_models` and `tree_nodes` tables).

Models are embedded in the query plan, so rows are scored map-side without a join. Catalogues of any size are
processed in bounded batches. Each batch yields one DataFrame, which should be written before the next is built.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row

from riskloom.functions.confusion import REACHES_THRESHOLD
from riskloom.functions.numeric import sigmoid
from riskloom.functions.sql import array_of, is_one_of, literal, aliased_columns, sum_of
from riskloom.models.trees import MAX_NODES, Node, TreeEnsemble
from riskloom.operators.frames import collect_at_most
from riskloom.schema import (
    ATTRIBUTE_COLUMNS,
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
)

MODELS_PER_PASS = 32
TERMS_PER_PASS = 20_000
NODES_PER_PASS = 1_000_000

IS_TREE_MODEL = "model_kind IN ('forest', 'boost')"

# One row per linear model: a slope and center for each numeric or flag column used, and a weight per category level.
_LINEAR_MODEL_SCHEMA = ", ".join(
    [
        "model_id: bigint, threshold: double, constant: double",
        *(
            f"{name}_slope: double, {name}_center: double"
            for name in NUMERIC_COLUMNS + FLAG_COLUMNS
        ),
        *(f"{name}_weights: map<string, double>" for name in CATEGORICAL_COLUMNS),
    ]
)
_LINEAR_MARGIN = sum_of(
    [
        "constant",
        *(
            f"nvl2({name}_slope, (double({name}) - {name}_center) * {name}_slope, 0D)"
            for name in NUMERIC_COLUMNS + FLAG_COLUMNS
        ),
        *(
            f"coalesce(try_element_at({name}_weights, {name}), 0D)"
            for name in CATEGORICAL_COLUMNS
        ),
    ]
)


def linear_scores(
    cleaned_df: DataFrame, saved_models: DataFrame, kept: Sequence[str]
) -> Iterator[DataFrame]:
    """Score cleaned loans with all linear models, yielding `model_id`, the `kept` columns, `score` and `prediction`.

    Each model applies its own encoding and scaling, and predicts a default when the score is strictly above its
    threshold. The score is null if a numeric or flag value the model uses is missing, or if any model term is invalid.
    """
    linear_models_df = saved_models.where("model_kind = 'linear'").selectExpr(
        "*", "greatest(size(terms), 0) AS size"
    )
    scoring_columns = aliased_columns(
        score=f"nanvl({sigmoid(_LINEAR_MARGIN)}, NULL)",
        prediction="int(score > threshold)",
    )
    for models in _batch_models(linear_models_df, TERMS_PER_PASS):
        exploded_df = cleaned_df.selectExpr(
            "*",
            _inline_rows_expr(map(_linear_model_fields, models), _LINEAR_MODEL_SCHEMA),
        )
        yield exploded_df.select("model_id", *kept, *scoring_columns)


def tree_scores(
    df: DataFrame,
    feature_names: Sequence[str],
    saved_models: DataFrame,
    tree_nodes: DataFrame,
    kept: Sequence[str],
) -> Iterator[DataFrame]:
    """Score `features` with all tree models, yielding `model_id`, the `kept` columns, `score` and `prediction`."""
    node_counts_df = tree_nodes.groupBy("model_id").agg(
        *aliased_columns(size="count(*)")
    )
    tree_models_df = (
        saved_models.where(IS_TREE_MODEL).drop("terms").join(node_counts_df, "model_id")
    )
    for models in _batch_models(tree_models_df, NODES_PER_PASS):
        score_columns, result_rows = [], []
        for idx, (model, ensemble) in enumerate(
            zip(models, load_ensembles(models, tree_nodes, feature_names))
        ):
            score_columns.append(ensemble.score().alias(f"score_{idx}"))
            result_rows.append(
                [literal(model.model_id), literal(model.threshold), f"score_{idx}"]
            )
        unpivot_expr = _inline_rows_expr(
            result_rows, "model_id: bigint, threshold: double, score: double"
        )
        scored_df = df.select(*kept, *score_columns).selectExpr(*kept, unpivot_expr)
        yield scored_df.selectExpr(
            "model_id", *kept, "score", f"int({REACHES_THRESHOLD}) AS prediction"
        )


def load_ensembles(
    models: Sequence[Row], tree_nodes: DataFrame, feature_names: Sequence[str]
) -> list[TreeEnsemble]:
    """Load the tree ensembles for the given `saved_models` rows."""
    nodes_df = tree_nodes.where(
        is_one_of("model_id", [model.model_id for model in models])
    )
    nodes_by_model = defaultdict(list)
    for node in collect_at_most(nodes_df, MAX_NODES, "nodes in one model").to_pylist():
        nodes_by_model[node.pop("model_id")].append(Node(**node))
    return [
        TreeEnsemble(
            model.model_kind,
            feature_names,
            nodes_by_model[model.model_id],
            model.intercept,
        )
        for model in models
    ]


def _batch_models(models_df: DataFrame, max_total_size: int) -> Iterator[list[Row]]:
    """Batch consecutive models up to a combined `size` of `max_total_size`. Yield one empty batch if there are none."""
    batch, total_size = [], 0
    for model in models_df.toLocalIterator():
        if batch and (
            len(batch) == MODELS_PER_PASS or total_size + model.size > max_total_size
        ):
            yield batch
            batch, total_size = [], 0
        batch.append(model)
        total_size += model.size
    yield batch


def _inline_rows_expr(rows: Iterable[Sequence[str]], fields: str) -> str:
    """Build a SQL `inline` expression that generates one row with the given `fields` per list of expressions."""
    structs = array_of(
        f"cast(struct({', '.join(row)}) AS struct<{fields}>)" for row in rows
    )
    return f"inline(cast({structs} AS array<struct<{fields}>>))"


def _linear_model_fields(model: Row) -> list[str]:
    """Build the `_LINEAR_MODEL_SCHEMA` values, merging terms by column or level. An invalid term makes `constant` null."""
    constant = model.intercept
    slopes = defaultdict(float)
    centers = {}
    weights = {name: defaultdict(float) for name in CATEGORICAL_COLUMNS}
    for term in filter(None, model.terms or ()):
        column = term.source_column
        term_params = (term.weight, term.center, term.spread)
        if (
            column not in ATTRIBUTE_COLUMNS
            or None in term_params
            or not all(map(math.isfinite, term_params))
        ):
            constant = None
            break
        slope = term.weight / (term.spread or 1.0)
        if column not in CATEGORICAL_COLUMNS:
            slopes[column] += slope
            centers.setdefault(column, term.center)
        elif term.category_level is not None:
            weights[column][term.category_level] += slope
        constant += slope * (centers.get(column, 0.0) - term.center)
    return [
        *map(literal, (model.model_id, model.threshold, constant)),
        *(
            literal(values.get(name))
            for name in NUMERIC_COLUMNS + FLAG_COLUMNS
            for values in (slopes, centers)
        ),
        *(
            f"map_from_arrays({literal(level_weights)}, {literal(level_weights.values())})"
            for level_weights in weights.values()
        ),
    ]
