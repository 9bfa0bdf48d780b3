"""SQL expressions for strict numeric parsing and for arithmetic that treats NaN and infinity as missing."""

from riskloom.functions.sql import INFINITY

_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: str) -> str:
    """Check that `value` is finite with a range predicate that pushes down to Parquet. NaN sorts above infinity."""
    return f"({value} > -{INFINITY} AND {value} < {INFINITY})"


def finite(value: str) -> str:
    """Return `value`, or null if it is NaN or infinite."""
    return f"if(abs({value}) < {INFINITY}, {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator`, returning 0 for null inputs or division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(margin: str) -> str:
    """Convert the log-odds `margin` to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def log_loss_of_margin(margin: str, label: str) -> str:
    """Compute per-row log loss from log-odds, which stays accurate when the probability would round to 0 or 1."""
    return f"(greatest(if({label} = 1, -{margin}, {margin}), 0D) + log1p(exp(-abs({margin}))))"


def is_integer_literal(text: str) -> str:
    """Check whether `text` is an integer literal, allowing a sign and surrounding spaces."""
    return rf"({text} RLIKE r'^ *+{_INTEGER} *+\z')"


def is_decimal_literal(text: str, padded: bool = True) -> str:
    """Check whether `text` is a decimal literal, allowing a sign, an exponent and, if `padded`, surrounding spaces."""
    padding = " *+" if padded else ""
    return rf"({text} RLIKE r'^{padding}{_DECIMAL}{padding}\z')"


def parse_integer(text: str, data_type: str) -> str:
    """Parse the integer literal `text` as `data_type`, returning null if it is invalid or overflows."""
    return f"if({is_integer_literal(text)}, try_cast({text} AS {data_type}), NULL)"


def parse_decimal(text: str, padded: bool = True) -> str:
    """Parse a decimal literal as a double, or null if invalid. A plain cast would also accept '1d' or '0x1p3'."""
    return f"if({is_decimal_literal(text, padded)}, try_cast({text} AS double), NULL)"
