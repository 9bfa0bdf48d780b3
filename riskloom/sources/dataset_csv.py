"""Parsing of raw loan CSV files whose header spelling and column order vary by file.

The input is a DataFrame of numbered lines (`file_name`, `line_no`, `line_text`). Each line is joined to its
file's compact header metadata, so a large file can be parsed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.csv_fields import unescape_field, is_null_token, split_fields
from riskloom.functions.numeric import (
    finite,
    is_decimal_literal,
    is_finite,
    is_integer_literal,
    parse_decimal,
    parse_integer,
)
from riskloom.functions.sql import array_of, is_one_of, literal, aliased_columns, quoted
from riskloom.functions.text import column_name
from riskloom.operators.frames import collect_at_most, compact_partitions, spread
from riskloom.operators.skew import join_lookup
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    EXTRA_COLUMN_PREFIX,
    LABEL,
    NUMERIC_COLUMNS,
)

LINE_KEY = ("file_name", "line_no")
PARSE_STATUSES = ("empty", "bad_quoting", "too_long", "bad_number", "accepted")
REJECTION_REASONS = ("no_header", "bad_quoting", "too_long", "bad_number")

MAX_NUMERIC_COLUMNS = 500

_LABEL_IN_HEADER = "default"
_REQUIRED_NAMES = sorted((*FLAG_COLUMNS, *CATEGORICAL_COLUMNS, _LABEL_IN_HEADER))
_INTEGER_TYPES = {"loan_id": "bigint", LABEL: "int"}
_BOOLEAN_LITERALS = ("True", "TRUE", "true", "False", "FALSE", "false")


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with a parseable header, with its `raw_names` and normalised `names`."""
    return (
        lines_df.where("line_no = 1")
        .selectExpr(
            "file_name", r"regexp_replace(line_text, r'^\x{FEFF}', '') AS header"
        )
        .where("header <> ''")
        .selectExpr(
            "file_name",
            f"transform({split_fields('header')}, cell -> {unescape_field('cell')}) AS raw_names",
        )
        .where("raw_names IS NOT NULL")
        .selectExpr(
            "*", f"transform(raw_names, cell -> {column_name('cell')}) AS names"
        )
    )


def explode_header_columns(lines_df: DataFrame) -> DataFrame:
    """Return one row per header column with its normalised name; `collides` flags duplicates of an earlier name."""
    columns_df = read_headers(lines_df).selectExpr(
        "file_name", "posexplode(arrays_zip(raw_names, names)) AS (place, cell)"
    )
    return columns_df.select(
        "file_name",
        *aliased_columns(
            column_no="place + 1",
            raw_name="cell.raw_names",
            column_name="cell.names",
            collides="place > min(place) OVER (PARTITION BY file_name, cell.names)",
        ),
    )


def parse_lines(
    lines_df: DataFrame,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    keep_further: bool = False,
) -> DataFrame:
    """Parse each data line into typed loan columns and a `verdict`; `line_text` is null for accepted lines.

    Columns are resolved by name, using the first of any duplicates. Missing columns, missing trailing fields and
    null tokens become null. With `keep_further`, the `_further` map holds the fields of all extra named columns.
    """
    columns = ("loan_id", *numeric_columns, *FLAG_COLUMNS, *CATEGORICAL_COLUMNS, LABEL)
    indices_expr = array_of(
        f"int(array_position(names, {literal(_header_name(column))})) - 1"
        for column in columns
    )
    layout_columns = aliased_columns(width="size(names)", places=indices_expr)
    field_expr = f"if({is_null_token('get(fields, at)')}, NULL, get(fields, at))"
    extracted_columns = aliased_columns(
        _defect="""CASE WHEN width IS NULL THEN 'no_header' WHEN line_text = '' THEN 'empty'
                        WHEN fields IS NULL THEN 'bad_quoting' WHEN size(fields) > width THEN 'too_long' END""",
        _cells=f"transform(places, at -> {field_expr})",
    )
    if keep_further:
        entries_expr = f"transform({_extra_names_expr(numeric_columns)}, name -> struct(name, int(array_position(names, name)) - 1))"
        layout_columns += aliased_columns(
            further_places=f"map_from_entries({entries_expr})"
        )
        extracted_columns += aliased_columns(
            _further=f"transform_values(further_places, (name, at) -> {field_expr})"
        )
    layouts_df = read_headers(lines_df).select("file_name", *layout_columns)
    raw_exprs = {
        column: f"get(_cells, {index})" for index, column in enumerate(columns)
    }
    typed_columns = aliased_columns(
        **{
            column: _parse_field_expr(column, expr)
            for column, expr in raw_exprs.items()
        }
    )
    validity_checks = [
        f"({raw_exprs[column]} IS NULL OR {column} IS NOT NULL)"
        for column in _INTEGER_TYPES
    ]
    validity_checks += [
        f"({is_finite(quoted(column))} OR {raw_exprs[column]} IS NULL)"
        for column in numeric_columns
    ]
    status_columns = aliased_columns(
        verdict=f"coalesce(_defect, if({' AND '.join(validity_checks)}, 'accepted', 'bad_number'))",
        line_text="if(verdict = 'accepted', NULL, line_text)",
    )
    fields_df = _split_data_lines(lines_df, layouts_df, "left").select(
        *LINE_KEY, "line_text", *extracted_columns
    )
    output_columns = (
        (*LINE_KEY, *columns, "_further") if keep_further else (*LINE_KEY, *columns)
    )
    return fields_df.select("*", *typed_columns).select(
        *map(quoted, output_columns), *status_columns
    )


def profile_extra_columns(
    lines_df: DataFrame,
    accepted_df: DataFrame,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Return each extra column's non-null count (`n_values`) and type (`kind`) over the accepted rows of all files.

    Columns that are entirely 'number' or entirely 'boolean' are flagged `can_be_scaled`. The rest are 'text' or 'empty'.
    """
    aggregations = aliased_columns(
        n_values="count(field)",
        n_numbers=f"count({finite(parse_decimal('field'))})",
        n_booleans=f"count_if({is_one_of('field', _BOOLEAN_LITERALS)})",
    )
    counts_df = (
        accepted_df.selectExpr("explode(_further) AS (column_name, field)")
        .groupBy("column_name")
        .agg(*aggregations)
    )
    profile_columns = aliased_columns(
        kind="""CASE WHEN n_values = 0 THEN 'empty' WHEN n_numbers = n_values THEN 'number'
                     WHEN n_booleans = n_values THEN 'boolean' ELSE 'text' END""",
        can_be_scaled="kind IN ('number', 'boolean')",
    )
    names_df = (
        read_headers(lines_df)
        .selectExpr(f"explode({_extra_names_expr(numeric_columns)}) AS column_name")
        .distinct()
    )
    return (
        names_df.join(counts_df, "column_name", "left")
        .fillna(0)
        .select("column_name", "n_values", *profile_columns)
    )


def with_extra_columns(accepted_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `_further` with a numeric column for each of `names`. Booleans become 1 or 0, non-numeric text null."""
    column_exprs = {}
    for name in names:
        field_expr = f"try_element_at(_further, {literal(name)})"
        boolean_expr = f"double(lower({field_expr}) = 'true')"
        column_exprs[EXTRA_COLUMN_PREFIX + name] = (
            f"if({is_one_of(field_expr, _BOOLEAN_LITERALS)}, {boolean_expr}, {parse_decimal(field_expr)})"
        )
    return accepted_df.select("*", *aliased_columns(**column_exprs)).drop("_further")


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted loan rows from the checkpointed output of `parse_lines`."""
    return parsed_df.where("verdict = 'accepted'").drop("verdict", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine from the checkpointed output of `parse_lines`, each with its `reason`."""
    rejected_df = parsed_df.where(is_one_of("verdict", REJECTION_REASONS))
    return compact_partitions(
        rejected_df.selectExpr(*LINE_KEY, "verdict AS reason", "line_text")
    )


def build_file_reports(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Report missing required columns, line counts by status and a `usable` flag per file with a parseable header."""
    missing_expr = f"array_except({literal(_REQUIRED_NAMES)}, names)"
    aggregations = {
        f"n_{status}": f"count_if(verdict = '{status}')" for status in PARSE_STATUSES
    }
    return (
        read_headers(lines_df)
        .select("file_name", *aliased_columns(missing_columns=missing_expr))
        .join(
            parsed_df.groupBy("file_name").agg(*aliased_columns(**aggregations)),
            "file_name",
            "left",
        )
        .fillna(0, list(aggregations))
        .selectExpr("*", "size(missing_columns) = 0 AND n_accepted > 0 AS usable")
    )


def infer_csv_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file: integer, float, boolean or text."""
    widths_df = read_headers(lines_df).selectExpr("file_name", "size(names) AS width")
    field_type_expr = f"""CASE WHEN {is_null_token("field")} THEN NULL
                    WHEN {is_integer_literal("field")} THEN 'integer'
                    WHEN {is_decimal_literal("field")} THEN 'float'
                    WHEN {is_one_of("field", _BOOLEAN_LITERALS)} THEN 'boolean' ELSE 'text' END"""
    valid_fields_expr = "if(line_text <> '' AND size(fields) <= width, fields, NULL)"
    aggregations = {
        "n_fields": "count(*)",
        "n_values": "count(kind)",
        **{
            f"n_{type_name}": f"count_if(kind = '{type_name}')"
            for type_name in ("integer", "float", "boolean")
        },
    }
    counts_df = (
        _split_data_lines(lines_df, widths_df, "inner")
        .selectExpr("file_name", f"posexplode({valid_fields_expr}) AS (place, field)")
        .selectExpr("file_name", "place + 1 AS column_no", f"{field_type_expr} AS kind")
        .groupBy("file_name", "column_no")
        .agg(*aliased_columns(**aggregations))
    )
    column_type_expr = """CASE WHEN n_null = 0 AND n_values > 0 AND n_integer = n_values THEN 'integer'
                       WHEN n_integer + n_float = n_values THEN 'float'
                       WHEN n_boolean = n_values THEN 'boolean' ELSE 'text' END"""
    # Every line has a first field, so a file's maximum `n_fields` equals its number of valid data lines.
    return (
        explode_header_columns(lines_df)
        .join(counts_df, ["file_name", "column_no"], "left")
        .fillna(0, list(aggregations))
        .selectExpr(
            "*", "max(n_fields) OVER (PARTITION BY file_name) - n_values AS n_null"
        )
        .selectExpr(
            "file_name",
            "column_no",
            "column_name",
            f"{column_type_expr} AS inferred_type",
            "n_values",
            "n_null",
        )
    )


def infer_numeric_columns(lines_df: DataFrame) -> list[str]:
    """Infer the numeric column names, in header order, for files whose schema is not known in advance.

    A column qualifies if it is not an ID, flag, categorical or label column and is fully numeric in at least one file.
    """
    numeric_df = infer_csv_column_types(lines_df).where(
        "inferred_type IN ('integer', 'float') AND n_values > 0"
    )
    candidates_df = numeric_df.where(
        f"NOT {is_one_of('column_name', ['', 'loan_id', *_REQUIRED_NAMES])}"
    )
    ordered_df = (
        candidates_df.groupBy("column_name")
        .agg(*aliased_columns(place="min(column_no)"))
        .orderBy("place", "column_name")
    )
    return collect_at_most(ordered_df, MAX_NUMERIC_COLUMNS, "number columns")[
        "column_name"
    ].to_pylist()


def _header_name(column: str) -> str:
    return _LABEL_IN_HEADER if column == LABEL else column


def _extra_names_expr(numeric_columns: Sequence[str]) -> str:
    return f"array_except(names, {literal(['', 'loan_id', *numeric_columns, *_REQUIRED_NAMES])})"


def _split_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, how: str
) -> DataFrame:
    joined_df = join_lookup(
        spread(lines_df.where("line_no <> 1")), headers_df, ["file_name"], how
    )
    return joined_df.selectExpr("*", f"{split_fields('line_text')} AS fields")


def _parse_field_expr(column: str, field_expr: str) -> str:
    if column in _INTEGER_TYPES:
        return parse_integer(field_expr, _INTEGER_TYPES[column])
    return (
        unescape_field(field_expr)
        if column in FLAG_COLUMNS + CATEGORICAL_COLUMNS
        else parse_decimal(field_expr)
    )
