"""Format-preserving pseudonymisation of personal data (PII).

Each value that passes validation for its kind is mapped to its rank among the valid values of the same format, and a
keyed Feistel permutation maps that rank to a different one. The pseudonym is therefore also valid and differs from
the original. The mapping is deterministic across documents, needs no lookup table or shuffle, and can only be
reversed with the key.
"""

import math
import re
import string
import unicodedata
from collections import Counter
from datetime import date
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.batches import append_batch_columns
from riskloom.llm.feistel import KeyedCycle

KINDS = ("email", "iban", "card", "ssn", "ip", "date", "phone")

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_TITLED_MONTH = "|".join([*_MONTHS, *(rf"{month}\.?" for month in _SHORT_MONTHS)])
_MONTH = f"(?=[A-Z])(?:{_TITLED_MONTH}|{_TITLED_MONTH.upper()})"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE_FIELD = re.compile(r"(\d+|[A-Z][A-Za-z]+)(st|nd|rd|th)?")
_ORDINAL_ENDINGS = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_CHARACTERS_PER_CHUNK = 64
_MAIL_NAME = r"[\w.%+-]++"
_MAIL_HOST = r"@[\w-]++(?:\.[\w-]++)++"
_PHONE_DIGIT = r"(?:[ .-]?\(?\d\)?)"
_HEXTETS_BY_DIGITS = [
    range(1),
    *(range(16**digits // 16, 16**digits) for digits in range(1, 5)),
]

# Country codes by IBAN length. The length is the only way to tell where a space-separated IBAN ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_OF_KNOWN_LENGTH = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?:\ ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_CANDIDATE = re.compile(
    rf"""
    (?<![\w.%+-])(?P<email>{_MAIL_NAME}(?:{_MAIL_HOST}|'{_MAIL_NAME}{_MAIL_HOST}(?!')))
    | (?<![0-9A-Za-z_])(?<![0-9]\.)(?a:
        (?=[A-Z]{{2}}\d\d)(?P<iban>{_IBAN_OF_KNOWN_LENGTH}
            |\w{{4}}(?:[A-Z\d]{{11,30}}|\ [A-Z\d]{{4}}(?:\ \d{{4}}){{1,6}}(?:\ \d{{1,3}})?))
        | (?P<card>\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}})
        | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
        | (?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}}|(?i:(?:[23][\da-f]{{3}}|fe80)(?:::?[\da-f]{{1,4}}){{1,7}}))
        | (?P<date>\d{{4}}(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d|\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-|-{_MONTH}-)\d{{4}}
            |(?:{_DAY}\ (?:of\ )?{_MONTH}|{_MONTH}\ {_DAY}),?\ \d{{4}})
        | (?P<phone>(?:\+?1[ .-]?)?(?:\(\d{{3}}\)[ .-]?\d{{3}}[ .-]|\d{{3}}[.-]\d{{3}}[.-])\d{{4}}
            |\+1(?:[ .-]?\d){{10}}|\+[2-9](?:{_PHONE_DIGIT}{{9,13}}?|{_PHONE_DIGIT}{{6,8}})[ .-]?\d)
    )(?!\.[0-9])(?:(?![0-9A-Za-z_])|(?=T[0-9][0-9]:|x[0-9]))
    """,
    re.VERBOSE,
)


def pseudonymise(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add the counts `n_replaced` and `n_<kind>` for each of `KINDS`.

    Separators, email domains, country codes, a card's first digit and the first group of a global or link-local IPv6
    address are preserved. Values that fail validation are unchanged. With `restore`, pseudonyms created with the same
    key are mapped back to their original values. Restored dates and IPv6 addresses may be formatted differently, and
    a grouped card number directly after another four-digit number is misparsed one time in ten. Null and empty texts
    are unchanged, with counts of 0. Every row is processed, and existing output columns are overwritten.
    """
    cycle = KeyedCycle(key, -1 if restore else 1)

    def pseudonymise_batch(texts: pa.Array) -> list:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        counts = np.zeros((len(KINDS), len(texts)), np.int64)
        replaced_texts = []
        for row in pc.indices_nonzero(candidate_mask).to_pylist():
            text, kind_counts = replace_values(
                texts[row].as_buffer().to_pybytes().decode(errors="replace"), cycle
            )
            counts[:, row] = [kind_counts[kind] for kind in KINDS]
            replaced_texts.append(text)
        return [
            pc.replace_with_mask(
                texts, candidate_mask, pa.array(replaced_texts, texts.type)
            ),
            counts.sum(axis=0),
            *counts,
        ]

    schema = ", ".join(
        ["text string", "n_replaced long", *(f"n_{kind} long" for kind in KINDS)]
    )
    return append_batch_columns(docs, "text", schema, pseudonymise_batch)


def replace_values(text: str, cycle: KeyedCycle) -> tuple[str, Counter]:
    """Return `text` with its valid PII values replaced, and the replacement count for each kind.

    If a candidate fails validation, the search resumes inside it, since a valid value may start there.
    """
    kind_counts = Counter()
    parts = []
    last_end = 0
    search_pos = 0
    while match := _CANDIDATE.search(text, search_pos):
        if pseudonym := _PSEUDONYMISERS[match.lastgroup](match[0], cycle):
            kind_counts[match.lastgroup] += 1
            parts += text[last_end : match.start()], pseudonym
            last_end = search_pos = match.end()
        else:
            search_pos = match.start() + 1
    return "".join([*parts, text[last_end:]]), kind_counts


def _pseudonymise_email(value: str, cycle: KeyedCycle) -> str | None:
    local_part, _, host = value.partition("@")
    chars = _extract_alphanumerics(local_part)
    return (
        f"{_replace_alphanumerics(local_part, _permute_text(chars, cycle, 'email'))}@{host}"
        if chars
        else None
    )


def _pseudonymise_iban(value: str, cycle: KeyedCycle) -> str | None:
    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{value[:2]}00')) % 97:02}"

    account = _extract_alphanumerics(value)[4:]
    if len(account) < 11 or compute_check_digits(account) != value[2:4]:
        return None
    account = _permute_text(account, cycle, f"iban {value[:2]}")
    return _replace_alphanumerics(
        value, value[:2] + compute_check_digits(account) + account
    )


def _pseudonymise_card(value: str, cycle: KeyedCycle) -> str | None:
    def append_luhn_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return f"{payload}{-sum(sum(divmod(term, 10)) for term in weighted) % 10}"

    digits = _extract_alphanumerics(value)
    is_plausible_card = digits[0] in "23456" or len(digits) == 16
    if not is_plausible_card or append_luhn_digit(digits[:-1]) != digits:
        return None
    return _replace_alphanumerics(
        value,
        append_luhn_digit(
            digits[0] + _permute_text(digits[1:-1], cycle, f"card {digits[0]}")
        ),
    )


def _pseudonymise_ssn(value: str, cycle: KeyedCycle) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(
        field in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_fields(fields, _SSN_FIELDS, cycle, "ssn")
    )


def _pseudonymise_ip(value: str, cycle: KeyedCycle) -> str | None:
    return (_pseudonymise_ipv6 if ":" in value else _pseudonymise_ipv4)(value, cycle)


def _pseudonymise_ipv4(value: str, cycle: KeyedCycle) -> str | None:
    octets, choices = zip(
        *((int(octet), _OCTETS_BY_DIGITS[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in valid_values for octet, valid_values in zip(octets, choices)):
        return None
    return ".".join(map(str, _permute_fields(octets, choices, cycle, "ip")))


def _pseudonymise_ipv6(value: str, cycle: KeyedCycle) -> str | None:
    """Permute an IPv6 address, keeping each group's significant digit count so zero-padded forms map consistently."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    prefix, *groups = filter(None, value.split(":"))
    choices = [_HEXTETS_BY_DIGITS[len(group.lstrip("0"))] for group in groups]
    permuted = _permute_fields(
        [int(group, 16) for group in groups], choices, cycle, f"ip {prefix.lower()}"
    )
    digits = "".join(
        f"{number:0{len(group)}x}" for number, group in zip(permuted, groups)
    )
    return (
        _replace_alphanumerics(
            value, prefix + (digits.upper() if value.isupper() else digits)
        )
        if any(permuted)
        else None
    )


def _pseudonymise_date(value: str, cycle: KeyedCycle) -> str | None:
    """Pseudonymise a date from 1900 to 2099 consistently across formats.

    Ambiguous slash- or dash-separated dates are parsed month-first if the first field can be a month.
    """
    fields = [field for field, _ in _DATE_FIELD.findall(value)]
    is_ambiguous = re.match(r"\d\d?[/-]\d", value)
    numbers = [
        int(field) if field.isdigit() else _SHORT_MONTHS.index(field[:3].title()) + 1
        for field in fields
    ]
    if fields[0].isdigit() and len(fields[0]) == 4:
        field_order = ("year", "month", "day")
    elif fields[0].isalpha() or is_ambiguous and numbers[0] <= 12:
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    try:
        date_value = date(**dict(zip(field_order, numbers)))
    except ValueError:
        return None
    if not _FIRST_DAY <= date_value.toordinal() <= _LAST_DAY:
        return None
    min_day = 13 if is_ambiguous and field_order[0] == "day" else 1
    while True:
        rank = cycle.move(
            date_value.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
        )
        date_value = date.fromordinal(_FIRST_DAY + rank)
        if date_value.day >= min_day:
            break
    width = 2 if all(field.isdigit() and len(field) > 1 for field in fields) else 1
    return _format_date_like(
        value, [getattr(date_value, field_name) for field_name in field_order], width
    )


def _format_date_like(value: str, numbers: list[int], width: int) -> str:
    """Replace the fields of the date `value` with `numbers`, preserving each field's format."""
    replacements = iter(numbers)

    def format_field(match: re.Match) -> str:
        (field, suffix), number = match.groups(), next(replacements)
        if field.isdigit():
            return f"{number:0{width}}{_ORDINAL_ENDINGS.get(number, 'th') if suffix else ''}"
        month_name = (
            _MONTHS if field.title() in _MONTHS and "." not in value else _SHORT_MONTHS
        )[number - 1]
        return month_name.upper() if field.isupper() else month_name

    return _DATE_FIELD.sub(format_field, value)


def _pseudonymise_phone(value: str, cycle: KeyedCycle) -> str:
    digits = _extract_alphanumerics(value)
    prefix_length = 2 if re.match(r"\+[2-9]", value) else len(digits) - 10
    return _replace_alphanumerics(
        value,
        digits[:prefix_length] + _permute_text(digits[prefix_length:], cycle, "phone"),
    )


def _permute_fields(
    fields: list, choices: list, cycle: KeyedCycle, domain: str
) -> list:
    """Encode `fields` as a mixed-radix rank over `choices`, permute the rank and decode it into new field values."""
    rank = 0
    for field, valid_values in zip(fields, choices):
        rank = rank * len(valid_values) + valid_values.index(field)
    rank = cycle.move(rank, math.prod(map(len, choices)), domain)
    result = []
    for valid_values in reversed(choices):
        rank, index = divmod(rank, len(valid_values))
        result.append(valid_values[index])
    return result[::-1]


def _permute_text(text: str, cycle: KeyedCycle, domain: str) -> str:
    chunks = (
        text[i : i + _CHARACTERS_PER_CHUNK]
        for i in range(0, len(text), _CHARACTERS_PER_CHUNK)
    )
    return "".join(
        "".join(
            _permute_fields(
                list(chunk), [*map(_replacement_alphabet, chunk)], cycle, domain
            )
        )
        for chunk in chunks
    )


def _replacement_alphabet(symbol: str) -> str:
    """Return the valid replacements for `symbol`: characters in the same Unicode category and 128-code-point block."""
    if symbol in string.digits:
        return string.digits
    block_start = ord(symbol) & ~127
    category = unicodedata.category(symbol)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(char) == category
    )


def _extract_alphanumerics(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _replace_alphanumerics(value: str, new_chars: str) -> str:
    """Replace the letters and digits of `value` with `new_chars`, preserving separators."""
    replacements = iter(new_chars)
    return "".join(next(replacements) if char.isalnum() else char for char in value)


_PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "ip": _pseudonymise_ip,
    "date": _pseudonymise_date,
    "phone": _pseudonymise_phone,
}
