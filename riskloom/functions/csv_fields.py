"""Strict parsing of a single CSV line.

Spark's CSV reader expects the same column order in all files and silently repairs malformed quoting. Raw loan
files have varying headers and malformed lines must be reported, so they are parsed with these expressions instead.
"""

from riskloom.functions.sql import is_one_of

# Field values treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = '[^",]*+'
_FIELD = f'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_VALID_CSV_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'


def split_fields(line: str) -> str:
    """Return SQL that splits an RFC 4180 line into fields without enclosing quotes; null if quoting is malformed.

    Embedded quotes stay escaped (doubled) until `unescape_field` is applied, which numeric fields never need.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_VALID_CSV_LINE}' THEN regexp_extract_all({line} || ',', r'{_FIELD_CONTENT}', 1)
    END"""


def unescape_field(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a field from `split_fields`."""
    return f"""replace({field}, '""', '"')"""


def is_null_token(field: str) -> str:
    """Return a SQL predicate that checks whether the untrimmed `field` is one of `NULL_TOKENS`."""
    return is_one_of(field, NULL_TOKENS)
