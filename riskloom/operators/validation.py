"""Data quality checks and profiling for raw loans, to catch values that would break training or silently become null."""

from pyspark.sql import DataFrame

from riskloom.functions.numeric import finite, ratio
from riskloom.functions.sql import INFINITY, array_of, literal, aliased_columns
from riskloom.functions.text import is_blank, strip_whitespace
from riskloom.operators.frames import create_local_df
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    HAS_LABEL,
    LABEL,
    NUMERIC_COLUMNS,
)

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Maps (check, column) to the SQL predicate that matches failing rows.
_FAILURE_CONDITIONS = {
    **{("missing", name): f"{name} IS NULL" for name in ("loan_id", LABEL)},
    **{
        ("missing", name): f"{name} IS NULL OR isnan({name})"
        for name in NUMERIC_COLUMNS
    },
    **{
        ("missing", name): is_blank(name) for name in FLAG_COLUMNS + CATEGORICAL_COLUMNS
    },
    **{("infinite", name): f"abs({name}) = {INFINITY}" for name in NUMERIC_COLUMNS},
    **{
        ("unmapped", name): f"lower({strip_whitespace(name)}) NOT IN ('', 'yes', 'no')"
        for name in FLAG_COLUMNS
    },
    ("not_binary", LABEL): f"NOT {HAS_LABEL}",
}


def validate_loans(raw_loans: DataFrame) -> DataFrame:
    """Add `failed_checks` and a `status` of 'passed' or 'quarantined', leaving the input columns unchanged."""
    check_results = array_of(
        f"if({condition}, '{check}:{column}', '')"
        for (check, column), condition in _FAILURE_CONDITIONS.items()
    )
    status = "if(size(failed_checks) = 0, 'passed', 'quarantined')"
    return raw_loans.select(
        "*",
        *aliased_columns(
            failed_checks=f"array_remove({check_results}, '')", status=status
        ),
    )


def summarise_validation(validated_loans: DataFrame) -> DataFrame:
    """Summarise stored `validate_loans` output per check and column: failure count, rate and first failing row."""
    checks = create_local_df(
        validated_loans.sparkSession,
        [(f"{check}:{column}", check, column) for check, column in _FAILURE_CONDITIONS],
        "failure string, check_name string, column_name string",
    )
    failures = (
        validated_loans.where("status = 'quarantined'")
        .selectExpr("row_no", "explode(failed_checks) AS failure")
        .groupBy("failure")
        .agg(*aliased_columns(n_failed="count(*)", first_row_no="min(row_no)"))
    )
    failure_rate = ratio("n_failed", literal(validated_loans.count()))
    return checks.join(failures, "failure", "left").select(
        "check_name",
        "column_name",
        *aliased_columns(n_failed="coalesce(n_failed, 0)", failed_share=failure_rate),
        "first_row_no",
    )


def profile_numeric_columns(raw_loans: DataFrame) -> DataFrame:
    """Profile each numeric column by label: exact counts, min and max, and approximate quantiles and distinct counts.

    Runs in one pass using fixed-size sketches. Quantile ranks are accurate to 0.1%, distinct counts to about 1%.
    """
    column_structs = array_of(
        f"struct('{name}' AS column_name, {finite(name)} AS value)"
        for name in NUMERIC_COLUMNS
    )
    aggregations = aliased_columns(
        n_values="count(value)",
        n_missing="count(*) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        quantiles=f"percentile_approx(value, {literal(QUANTILES.values())}, 1000)",
        n_distinct="hll_sketch_estimate(hll_sketch_agg(nvl2(value, xxhash64(value + 0D), NULL), 14))",
    )
    unpivoted = raw_loans.where(HAS_LABEL).selectExpr(
        LABEL, f"inline({column_structs})"
    )
    return (
        unpivoted.groupBy("column_name", LABEL)
        .agg(*aggregations)
        .selectExpr(
            "column_name",
            LABEL,
            "n_values",
            "n_missing",
            "min_value",
            "max_value",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
            "n_distinct",
        )
    )
