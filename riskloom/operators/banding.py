"""Banding (binning) of loan attributes, used to measure predictive power and drift.

Numeric columns are split at their exact deciles. Flags have the bands 'true' and 'false'. Categorical columns keep
levels covering at least 1% of the loans and group the rest together. Every attribute also has a band for missing
values. This keeps the number of bands, and therefore the window partitions, small regardless of the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import array_of, literal, aliased_columns
from riskloom.functions.time import utc_date
from riskloom.operators.encoding import unpivot_categories
from riskloom.operators.ordered import with_window_aggregates, group_sum, running_sum
from riskloom.operators.scaling import unpivot_features
from riskloom.schema import (
    ATTRIBUTE_COLUMNS,
    CATEGORICAL_COLUMNS,
    HAS_LABEL,
    LABEL,
    NUMERIC_COLUMNS,
)
from riskloom.session import checkpoint_frame

NUMBER_BANDS = 10
LOANS_PER_LEVEL = 100

# Conventional population stability index (PSI) thresholds for moderate and major shifts.
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25

# Lower bound on a band's share, to avoid log(0) for empty bands.
_MIN_SHARE = "1e-4"


@dataclass(frozen=True)
class Banding:
    """Band definitions: ascending upper bounds (`ends`) per numeric column and sorted `levels` per categorical column."""

    ends: Mapping[str, Sequence[float]]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, cleaned_df: DataFrame) -> "Banding":
        """Compute the bands from cleaned, checkpointed loans."""
        value_counts_df = (
            unpivot_features(cleaned_df, NUMERIC_COLUMNS)
            .where("value IS NOT NULL")
            .groupBy("feature_no", "value")
            .count()
        )
        window_aggs = [running_sum("n_up_to", "count"), group_sum("n_values", "count")]
        cumulative_df = with_window_aggregates(
            checkpoint_frame(value_counts_df), ["feature_no"], "value", window_aggs
        )
        is_band_boundary = f"{NUMBER_BANDS} * n_up_to div n_values > {NUMBER_BANDS} * (n_up_to - count) div n_values"
        bounds = (
            cumulative_df.where(f"{is_band_boundary} AND n_up_to < n_values")
            .select("feature_no", "value")
            .collect()
        )

        level_counts_df = (
            unpivot_categories(cleaned_df)
            .groupBy("column_name", "category_level")
            .count()
        )
        frequent_levels = (
            level_counts_df.where(f"count * {LOANS_PER_LEVEL} >= {cleaned_df.count()}")
            .drop("count")
            .collect()
        )
        return cls(
            {
                name: sorted(bound for feature_no, bound in bounds if feature_no == idx)
                for idx, name in enumerate(NUMERIC_COLUMNS, start=1)
            },
            {
                name: sorted(
                    level for column, level in frequent_levels if column == name
                )
                for name in CATEGORICAL_COLUMNS
            },
        )

    def bands(self, cleaned_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Unpivot attributes into rows of `passthrough_columns`, `attribute_no` and `band_no` (0 for missing values)."""
        bands_expr = array_of(
            f"coalesce({self._band_no(name)}, 0)" for name in ATTRIBUTE_COLUMNS
        )
        return cleaned_df.selectExpr(
            *passthrough_columns, f"posexplode({bands_expr}) AS (attribute_no, band_no)"
        )

    def band_names(self, attribute: str) -> list[str]:
        """Return the band labels for `attribute`, indexed by `band_no`."""
        if attribute in self.ends:
            return [
                "(missing)",
                *(f"up to {bound!r}" for bound in self.ends[attribute]),
                "(higher)",
            ]
        if attribute in self.levels:
            return ["(missing)", "(other)", *self.levels[attribute]]
        return ["(missing)", "false", "true"]

    def _band_no(self, attribute: str) -> str:
        if attribute in self.ends:
            bounds = enumerate([*self.ends[attribute], math.inf], start=1)
            return f"CASE {' '.join(f'WHEN {attribute} <= {literal(bound)} THEN {band_no}' for band_no, bound in bounds)} END"
        if attribute in self.levels:
            return f"1 + int(array_position(cast({literal(self.levels[attribute])} AS array<string>), {attribute}))"
        return f"1 + int({attribute})"


def weights_of_evidence(cleaned_df: DataFrame) -> DataFrame:
    """Compute the default rate and weight of evidence (higher is safer) of labelled loans per attribute and band.

    `information_value` summarizes each attribute: near 0 means no predictive power, far above 0.5 suggests label leakage.
    """
    labelled_df = checkpoint_frame(cleaned_df.where(HAS_LABEL))
    banding = Banding.fit(labelled_df)
    agg_columns = aliased_columns(
        n_rows="count(*)", n_defaulted=f"count_if({LABEL} = 1)"
    )
    counts_df = (
        banding.bands(labelled_df, LABEL)
        .groupBy("attribute_no", "band_no")
        .agg(*agg_columns)
    )
    attribute_window = "OVER (PARTITION BY attribute_no)"
    share_columns = aliased_columns(
        repaid=_clamped_share(
            "n_rows - n_defaulted", f"sum(n_rows - n_defaulted) {attribute_window}"
        ),
        defaulted=_clamped_share("n_defaulted", f"sum(n_defaulted) {attribute_window}"),
    )
    return counts_df.select("*", *share_columns).selectExpr(
        f"{literal(ATTRIBUTE_COLUMNS)}[attribute_no] AS column_name",
        "band_no",
        f"{literal(map(banding.band_names, ATTRIBUTE_COLUMNS))}[attribute_no][band_no] AS band",
        "n_rows",
        "n_defaulted",
        "n_defaulted / n_rows AS default_rate",
        "ln(repaid / defaulted) AS weight_of_evidence",
        f"sum({_divergence('repaid', 'defaulted')}) {attribute_window} AS information_value",
    )


def monthly_drift(baseline_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the population stability index of cleaned `messages` against `baseline_df` per UTC month and attribute."""
    baseline_df = checkpoint_frame(baseline_df)
    banding = Banding.fit(baseline_df)
    expected_counts = [
        [0] * len(banding.band_names(name)) for name in ATTRIBUTE_COLUMNS
    ]
    for attribute_no, band_no, count in (
        banding.bands(baseline_df).groupBy("attribute_no", "band_no").count().collect()
    ):
        expected_counts[attribute_no][band_no] = count

    with_month_df = messages.selectExpr(
        "*", f"trunc({utc_date('submitted_at')}, 'month') AS month"
    )
    agg_columns = aliased_columns(
        n_messages="sum(count)",
        counts="map_from_entries(collect_list(struct(band_no, count)))",
    )
    expected_share = _clamped_share("n_known", literal(sum(expected_counts[0])))
    actual_share = _clamped_share("try_element_at(counts, band_no)", "n_messages")
    psi_terms = f"transform({literal(expected_counts)}[attribute_no], (n_known, band_no) -> {_divergence(actual_share, expected_share)})"
    metric_columns = aliased_columns(
        column_name=f"{literal(ATTRIBUTE_COLUMNS)}[attribute_no]",
        n_messages="n_messages",
        stability_index=f"aggregate({psi_terms}, 0D, (total, term) -> total + term)",
        shift=f"""CASE WHEN stability_index >= {MAJOR_SHIFT} THEN 'major'
                       WHEN stability_index >= {MODERATE_SHIFT} THEN 'moderate' ELSE 'none' END""",
    )
    counts_df = (
        banding.bands(with_month_df, "month")
        .groupBy("month", "attribute_no", "band_no")
        .count()
    )
    return (
        counts_df.groupBy("month", "attribute_no")
        .agg(*agg_columns)
        .select("month", *metric_columns)
    )


def _clamped_share(numerator: str, denominator: str) -> str:
    return f"greatest(try_divide({numerator}, {denominator}), {_MIN_SHARE})"


def _divergence(share: str, other_share: str) -> str:
    return f"({share} - {other_share}) * ln({share} / {other_share})"
