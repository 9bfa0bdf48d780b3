"""From cleaned loans to numeric features: category levels, indicators and the fitted feature specification.

The features are the numbers, the flags as 1 and 0, and one indicator for each category level but the first.
Which columns exist thus depends on the data, so the specification is saved and later data is encoded from it.
Levels may be of any length. Long ones are collected and compared in abridged form, which bounds a vocabulary's bytes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    array_of,
    concat_of,
    is_one_of,
    literal,
    aliased_columns,
    quoted,
    sum_of,
)
from riskloom.functions.text import truncate_with_hash
from riskloom.operators.cleaning import numeric_columns
from riskloom.operators.frames import collect_at_most
from riskloom.operators.ordered import with_row_number
from riskloom.operators.scaling import fit_scaler, standardise_expr
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    EXTRA_COLUMN_PREFIX,
    LABEL,
)
from riskloom.session import checkpoint_frame

# Dense encoding stores one value per level in every row, so it is not feasible for larger vocabularies.
MAX_DENSE_FEATURES = 100_000

_MAX_INLINE_INDICATORS = 48


def unpivot_categories(cleaned_df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Unpivot non-null categorical values to `column_name` and `category_level`, keeping `passthrough_exprs`."""
    structs_expr = array_of(
        f"struct('{name}' AS column_name, {name} AS category_level)"
        for name in CATEGORICAL_COLUMNS
    )
    return cleaned_df.selectExpr(*passthrough_exprs, f"inline({structs_expr})").where(
        "category_level IS NOT NULL"
    )


def index_category_levels(cleaned_df: DataFrame, **count_conditions: str) -> DataFrame:
    """Index each category's levels in code-point order, returning a zero-based `level_no` and `n_rows` per level.

    Every level except the first gets an indicator, identified by `feature_name` and a one-based `indicator_no` that
    runs across all categories. Each keyword argument adds a column counting the level's rows that match its condition.
    """
    unpivoted_df = unpivot_categories(
        cleaned_df,
        *(f"{condition} AS {name}" for name, condition in count_conditions.items()),
    )
    count_cols = aliased_columns(
        n_rows="count(*)", **{name: f"count_if({name})" for name in count_conditions}
    )
    levels_df = checkpoint_frame(
        unpivoted_df.groupBy("column_name", "category_level").agg(*count_cols)
    )
    cardinalities = dict.fromkeys(CATEGORICAL_COLUMNS, 1) | dict(
        levels_df.groupBy("column_name").count().collect()
    )
    offsets = accumulate(
        (cardinality - 1 for cardinality in cardinalities.values()), initial=0
    )
    offset_cases = " ".join(
        f"WHEN '{name}' THEN {offset}" for name, offset in zip(cardinalities, offsets)
    )
    index_cols = aliased_columns(
        level_no="int(position - 1)",
        indicator_no=f"if(position > 1, level_no + CASE column_name {offset_cases} END, NULL)",
        feature_name="if(position > 1, column_name || '_' || category_level, NULL)",
    )
    ranked_df = with_row_number(
        levels_df,
        ["column_name"],
        "category_level",
        largest_group=max(cardinalities.values()),
    )
    return ranked_df.select(
        "column_name", "category_level", *index_cols, "n_rows", *count_conditions
    )


def level_report(cleaned_df: DataFrame) -> DataFrame:
    """Return the indexed category levels with their total and defaulted row counts."""
    return index_category_levels(cleaned_df, n_defaulted=f"{LABEL} = 1").drop(
        "indicator_no"
    )


def fit_specification(
    cleaned_df: DataFrame, train_condition: str = "true"
) -> DataFrame:
    """Fit the `FeatureSpec` table, taking levels from all rows and statistics from rows matching `train_condition`.

    Features are numbered from 1. Each category's first level has a row with a null `feature_no`: it gets no
    indicator, but must be distinguishable from unseen levels. Indicator statistics are derived from level
    counts, so no indicators are materialised and any number of levels can be fitted.
    """
    columns = sorted(
        [*numeric_columns(cleaned_df), *FLAG_COLUMNS],
        key=lambda name: name.startswith(EXTRA_COLUMN_PREFIX),
    )
    scaler_df = checkpoint_frame(fit_scaler(cleaned_df.where(train_condition), columns))
    [n_train] = scaler_df.selectExpr("n_values + n_missing").first()
    numeric_spec_df = scaler_df.select(
        "feature_no",
        "feature_name",
        *aliased_columns(source_column="feature_name", category_level="string(NULL)"),
        "n_values",
        "mean",
        "deviation",
    )
    indicator_spec_cols = aliased_columns(
        feature_no=f"indicator_no + {len(columns)}",
        feature_name="feature_name",
        source_column="column_name",
        category_level="category_level",
        n_values=f"{n_train}L",
        mean=f"try_divide(n_train, {n_train}L)",
        deviation="if(mean IN (0, 1), 1D, sqrt(mean * (1 - mean)))",
    )
    return numeric_spec_df.unionByName(
        index_category_levels(cleaned_df, n_train=train_condition).select(
            *indicator_spec_cols
        )
    )


def one_hot_encode(cleaned_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Add the one-hot array `indicators` (first levels dropped) and `active_names`, the names of those set to 1."""
    indicator_levels_df = _truncate_columns(
        levels_df.where("level_no > 0"), "category_level"
    ).drop("feature_name")
    vocabulary = (
        collect_at_most(indicator_levels_df, MAX_DENSE_FEATURES, "category levels")
        .sort_by("indicator_no")
        .to_pylist()
    )
    key_cols = {column: f"_{column}" for column in CATEGORICAL_COLUMNS}
    indicators = [
        _Indicator(key_cols[row["column_name"]], row["category_level"], 0, 1)
        for row in vocabulary
    ]
    name_exprs = []
    for column, key_col in key_cols.items():
        is_active = is_one_of(
            key_col,
            (
                indicator.level
                for indicator in indicators
                if indicator.column == key_col
            ),
        )
        name_exprs.append(f"if({is_active}, '{column}_' || {column}, '')")
    encoded_cols = aliased_columns(
        indicators=_dense_array([], indicators, "int"),
        active_names=f"array_remove({array_of(name_exprs)}, '')",
    )
    keyed_df = cleaned_df.select(
        "*",
        *aliased_columns(
            **{
                key_col: truncate_with_hash(column)
                for column, key_col in key_cols.items()
            }
        ),
    )
    return keyed_df.select(*map(quoted, cleaned_df.columns), *encoded_cols)


@dataclass(frozen=True)
class FeatureSpec:
    """A fitted specification that encodes any cleaned loan with the same features, order and scaling."""

    features: Sequence[Mapping]
    first_levels: Mapping[str, str]

    @classmethod
    def from_table(cls, spec_df: DataFrame) -> "FeatureSpec":
        """Load the result of `fit_specification`."""
        truncated_df = _truncate_columns(spec_df, "feature_name", "category_level")
        rows = (
            collect_at_most(truncated_df, MAX_DENSE_FEATURES, "features")
            .sort_by("feature_no")
            .to_pylist()
        )
        first_levels = {
            row["source_column"]: row["category_level"]
            for row in rows
            if row["feature_no"] is None
        }
        return cls([row for row in rows if row["feature_no"] is not None], first_levels)

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature["feature_name"] for feature in self.features]

    @property
    def numbers(self) -> list[str]:
        """The required numeric input columns."""
        columns = (feature["source_column"] for feature in self.features)
        return [
            name
            for name in columns
            if name not in FLAG_COLUMNS + CATEGORICAL_COLUMNS
            and not name.startswith(EXTRA_COLUMN_PREFIX)
        ]

    @property
    def further_names(self) -> list[str]:
        """The header names of the extra columns. A missing extra column is encoded as a null feature."""
        columns = (feature["source_column"] for feature in self.features)
        return [
            name.removeprefix(EXTRA_COLUMN_PREFIX)
            for name in columns
            if name.startswith(EXTRA_COLUMN_PREFIX)
        ]

    def encode(self, cleaned_df: DataFrame) -> DataFrame:
        """Replace the source columns with scaled `features` and `n_unseen`, the count of unseen category levels."""
        numeric_exprs, indicators = [], []
        for feature in self.features:
            column, mean, stddev = (
                feature["source_column"],
                feature["mean"],
                feature["deviation"],
            )
            if column in CATEGORICAL_COLUMNS:
                off, on = (
                    None if mean is None else (value - mean) / stddev
                    for value in (0, 1)
                )
                indicators.append(
                    _Indicator(column, feature["category_level"], off, on)
                )
            else:
                is_missing = (
                    column.startswith(EXTRA_COLUMN_PREFIX)
                    and column not in cleaned_df.columns
                )
                numeric_exprs.append(
                    standardise_expr(
                        "NULL" if is_missing else quoted(column), mean, stddev
                    )
                )
        unseen_exprs = []
        for column in CATEGORICAL_COLUMNS:
            known_levels = [
                indicator.level
                for indicator in indicators
                if indicator.column == column
            ]
            known_levels += (
                [self.first_levels[column]] if column in self.first_levels else []
            )
            unseen_exprs.append(
                f"int({column} IS NOT NULL AND NOT {is_one_of(column, known_levels)})"
            )
        encoded_cols = aliased_columns(
            features=_dense_array(numeric_exprs, indicators, "double"),
            n_unseen=sum_of(unseen_exprs),
        )
        source_cols = {
            *CATEGORICAL_COLUMNS,
            *(feature["source_column"] for feature in self.features),
        }
        passthrough_cols = (
            quoted(name) for name in cleaned_df.columns if name not in source_cols
        )
        return _truncate_columns(cleaned_df, *CATEGORICAL_COLUMNS).select(
            *passthrough_cols, *encoded_cols
        )


def _truncate_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {column: F.expr(truncate_with_hash(column)) for column in columns}
    )


class _Indicator(NamedTuple):
    """A one-hot feature whose value is `on` where `column` equals `level`, and `off` otherwise."""

    column: str
    level: str
    off: float | None
    on: float | None


def _dense_array(
    leading_exprs: Sequence[str], indicators: Sequence[_Indicator], data_type: str
) -> str:
    """Build an array expression of `leading_exprs` followed by `indicators`, which must be grouped by column.

    One comparison per indicator is fastest when there are few. With many, the row's `on` value is spliced into
    constant arrays instead, which keeps the generated code at a fixed size.
    """

    def cast_array(array_expr: str) -> str:
        return f"cast({array_expr} AS array<{data_type}>)"

    if len(indicators) <= _MAX_INLINE_INDICATORS:
        indicator_exprs = (
            f"if({name} = {literal(level)}, {literal(on)}, {literal(off)})"
            for name, level, off, on in indicators
        )
        return cast_array(array_of([*leading_exprs, *indicator_exprs]))
    segments = [cast_array(array_of(leading_exprs))]
    for column, column_indicators in groupby(
        indicators, key=lambda indicator: indicator.column
    ):
        _, levels, *off_on_values = zip(*column_indicators)
        off_array, on_array = (cast_array(literal(values)) for values in off_on_values)
        # A row that matches no level gets the position just past the end, where slices are empty.
        position = f"coalesce(nullif(int(array_position({literal(levels)}, {column})), 0), {len(levels) + 1})"
        suffix = f"slice({off_array}, {position} + 1, {len(levels)})"
        segments += [
            f"slice({off_array}, 1, {position} - 1)",
            f"slice({on_array}, {position}, 1)",
            suffix,
        ]
    return concat_of(segments)
