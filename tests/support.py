"""Helpers for writing test tables and comparing results against reference SQL or expected rows."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.queries.statements import build_statement
from riskloom.schema import TABLE_SCHEMAS


def add_rows(data_dir, table, rows):
    """Append `rows`, given as dicts, to a table as a new Parquet part file."""
    columns = (
        TABLE_SCHEMAS[table]
        .replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace(":", "")
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"SET TimeZone = 'UTC'; CREATE TABLE t ({columns.replace(' timestamp', ' timestamptz')})"
        )
        schema = conn.table("t").to_arrow_table().schema
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, tables):
    """Write every input table as two part files; those missing from `tables` are empty."""
    for table in TABLE_SCHEMAS:
        rows = tables.get(table, [])
        add_rows(data_dir, table, rows[::2])
        add_rows(data_dir, table, rows[1::2])
    return str(data_dir)


def run_reference_sql(query, data_dir):
    """Run the reference SQL for `query` in DuckDB against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(build_statement(query)).to_arrow_table().to_pylist()


def rows_of(frame):
    """Collect the rows of a DataFrame as dicts."""
    return frame.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    exact_values = [
        _as_text(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [_as_text(value) for value in row.values()]


def _as_text(value):
    if isinstance(value, list):
        return str([_as_text(item) for item in value])
    if isinstance(value, datetime):
        return value.isoformat()
    return f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)


def _is_close(one, other):
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other
