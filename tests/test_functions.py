"""Test scalar SQL expressions against Python's string and CSV handling."""

import csv
import itertools
import math
import sys

from riskloom.functions import csv_fields, numeric, text
from riskloom.functions.sql import is_one_of, literal, quoted
from riskloom.functions.time import utc_date
from riskloom.operators.frames import create_local_df
from tests.support import session_settings


def evaluate_expression(spark, expression, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [result for (result,) in df.selectExpr(expression).collect()]


def test_whitespace_trimming_matches_python_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    pad_chars = [*whitespace, "\u200b", "\ufeff", "\x00", "~", "!", "É", ""]
    values = [
        f"{prefix}Full Time{suffix}"
        for pad in pad_chars
        for prefix, suffix in [(pad, ""), ("", pad), (pad, pad * 2)]
    ]
    assert evaluate_expression(spark, text.clean_text("value"), values) == [
        value.strip().lower() for value in values
    ]
    assert evaluate_expression(spark, text.is_blank("value"), [*pad_chars, None]) == [
        *(not pad.strip() for pad in pad_chars),
        True,
    ]


def test_only_yes_and_no_parse_as_booleans(spark):
    cases = {
        "Yes": True,
        "No": False,
        "\tYES ": True,
        "no\x1f": False,
        "Y": None,
        "True": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, text.yes_no("value"), cases) == list(
        cases.values()
    )


def test_column_names_convert_to_snake_case_idempotently(spark):
    names = {
        "LoanID": "loan_id",
        " Has Co-Signer ": "has_co_signer",
        "DTIRatio": "dtiratio",
        "A-B/c D": "a_b_c_d",
        "x1Y2z": "x1_y2z",
        "aBcD": "a_bc_d",
    }
    assert evaluate_expression(
        spark, text.column_name("value"), [*names, *names.values()]
    ) == 2 * list(names.values())


def test_split_fields_matches_strict_csv_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    expression = f"transform({csv_fields.split_fields('value')}, field -> {csv_fields.unescape_field('field')})"

    def get_valid_encodings(field):
        quoted_field = '"' + field.replace('"', '""') + '"'
        return [quoted_field] if set(field) & set(',"') else [quoted_field, field]

    for line, fields in zip(lines, evaluate_expression(spark, expression, lines)):
        lenient_fields = next(csv.reader([line]))
        is_valid = any(
            ",".join(encoded) == line
            for encoded in itertools.product(*map(get_valid_encodings, lenient_fields))
        )
        assert fields == (lenient_fields if is_valid else None), line


def test_split_fields_handles_very_long_quoted_field(spark):
    content = 'ab"",' * 100_000
    assert evaluate_expression(
        spark, csv_fields.split_fields("value"), [f'1,"{content}"']
    ) == [["1", content]]


def test_numbers_are_parsed_strictly(spark):
    decimals = {
        " -1.5e3 ": -1500.0,
        ".5": 0.5,
        "5.": 5.0,
        "1d": None,
        "0x1p3": None,
        "NaN": None,
        "1\n": None,
    }
    assert evaluate_expression(spark, numeric.parse_decimal("value"), decimals) == list(
        decimals.values()
    )
    integers = {" +7 ": 7, "007": 7, "7.0": None, "2147483648": None, "": None}
    assert evaluate_expression(
        spark, numeric.parse_integer("value", "int"), integers
    ) == list(integers.values())


def test_escaping_literals_and_identifiers_prevents_sql_injection(spark):
    values = [
        "it's",
        "a\\",
        "${env:HOME}",
        "' OR true --",
        "\n",
        "Дом",
        -1,
        2**62,
        0.1,
        -math.inf,
        None,
        [1.5, 2.5],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a`b.c')}").columns == ["a`b.c"]
    assert evaluate_expression(spark, is_one_of("value", []), ["a"]) == [False]


def test_utc_date_ignores_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate_expression(
            spark,
            utc_date("timestamp(value)"),
            ["2025-03-01T23:59:59Z", "1969-12-31T23:59:59.5Z"],
        )
    assert list(map(str, dates)) == ["2025-03-01", "1969-12-31"]
