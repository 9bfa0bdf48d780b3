"""Cleaning of raw loans: normalize values, then deduplicate the normalized rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numeric import finite
from riskloom.functions.sql import array_of, aliased_columns, quoted, struct_of
from riskloom.functions.text import clean_text, yes_no
from riskloom.operators.skew import join_lookup
from riskloom.schema import ATTRIBUTE_COLUMNS, CATEGORICAL_COLUMNS, FLAG_COLUMNS, LABEL


def numeric_columns(loans: DataFrame) -> list[str]:
    """Return the names of the numeric attributes, i.e. all columns of type double."""
    return [name for name, data_type in loans.dtypes if data_type == "double"]


def clean_values(df: DataFrame) -> DataFrame:
    """Trim and lowercase categories, convert yes/no flags to booleans, and replace non-finite numbers with null."""
    select_exprs = {name: quoted(name) for name in df.columns}
    for columns, clean_fn in (
        (numeric_columns(df), finite),
        (FLAG_COLUMNS, yes_no),
        (CATEGORICAL_COLUMNS, clean_text),
    ):
        select_exprs |= {
            name: f"{clean_fn(quoted(name))} AS {quoted(name)}"
            for name in columns
            if name in select_exprs
        }
    return df.selectExpr(*select_exprs.values())


def deduplicate_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except `order_by`, keeping each group's first row and its row count in `copies`."""
    key_columns = [quoted(column) for column in df.columns if column not in order_by]
    # min() on a numeric column can use a hash aggregate, whereas min() on a struct requires a sort.
    min_order_expr = (
        f"min({struct_of(order_by)})"
        if len(order_by) > 1
        else f"struct(min({order_by[0]}) AS {order_by[0]})"
    )
    deduplicated_df = df.groupBy(*key_columns).agg(
        *aliased_columns(_first=min_order_expr, copies="count(*)")
    )
    return deduplicated_df.select("_first.*", *key_columns, "copies")


def clean_loans(raw_df: DataFrame, order_by: Sequence[str] = ("row_no",)) -> DataFrame:
    """Clean and deduplicate loans. The id is part of the deduplication key, so rows with different ids are kept."""
    return deduplicate_rows(clean_values(raw_df), order_by)


def first_version_per_loan(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each `loan_id` with the cleaned `columns` of its earliest row."""
    with_id_df = raw_df.where("loan_id IS NOT NULL")
    earliest_df = with_id_df.groupBy("loan_id").agg(
        *aliased_columns(_row=f"min_by({struct_of(columns)}, row_no)")
    )
    return clean_values(earliest_df.select("loan_id", "_row.*"))


def conflicting_loans(raw_df: DataFrame) -> DataFrame:
    """Find loans that still have multiple versions after `clean_loans`, and list the columns that differ.

    Only duplicate ids can conflict, so filtering to those first reduces the rows to clean and compare.
    """
    duplicate_ids_df = (
        raw_df.where("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .count()
        .where("count > 1")
        .select("loan_id")
    )
    versions_df = clean_loans(join_lookup(raw_df, duplicate_ids_df, ["loan_id"]))
    diff_exprs = (
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted((*ATTRIBUTE_COLUMNS, LABEL))
    )
    agg_columns = aliased_columns(
        n_versions="count(*)",
        n_rows="sum(copies)",
        first_row_no="min(row_no)",
        differing_columns=f"array_compact({array_of(diff_exprs)})",
        label_conflict=f"count_if({LABEL} = 0) > 0 AND count_if({LABEL} = 1) > 0",
    )
    return versions_df.groupBy("loan_id").agg(*agg_columns).where("n_versions > 1")
