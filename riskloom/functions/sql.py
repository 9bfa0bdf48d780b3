"""Helpers for safely building SQL expressions from identifiers and values."""

import re
from collections.abc import Iterable, Sequence
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "double('inf')"

_PLAIN_TEXT = re.compile(r"[\w .,#/<>-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python scalar or sequence as a SQL literal. Unsafe strings are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return f"({value})"
    if isinstance(value, Real):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    items = list(value)
    if items and all(isinstance(item, float) for item in items):
        # One string parses much faster than one expression per number; the optimiser constant-folds it into an array.
        return f"cast(split('{' '.join(map(str, items))}', ' ') AS array<double>)"
    return array_of(map(literal, items))


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def concat_of(arrays: Iterable[str]) -> str:
    """Concatenate the given array expressions."""
    return f"concat({', '.join(arrays)})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the named columns. Structs compare field by field."""
    return f"struct({', '.join(map(quoted, columns))})"


def is_one_of(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate for `value` over the literal `choices`, or false if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def sum_of(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced binary tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
