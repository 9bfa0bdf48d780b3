"""Pseudonyms preserve format and validity, are consistent for equal values, and are reversible with only the key."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.feistel import KeyedCycle
from riskloom.llm.inputs import PSEUDONYM_KEY_SETTING, pseudonym_key
from riskloom.llm.pseudonyms import pseudonymise, replace_values
from riskloom.llm.queries import pseudonymised_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import rows_of, session_settings

# The key and all PII in this file are synthetic test data.
KEY = b"made-up key"
FORWARD = KeyedCycle(KEY)
BACKWARD = KeyedCycle(KEY, -1)
PII_VALUES = {
    "email": [
        "ada.l+x@mail.example.com",
        "ÉLOÏSE.7@EXAMPLE.ORG",
        "иван@example.org",
        "x" * 200 + "@example.com",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
        "FR14 2004 1010 0505 0001 3M02 606",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ssn": ["123-45-6789"],
    "ip": [
        "192.0.2.17",
        "8.8.8.8",
        "255.255.255.255",
        "2001:db8::8a2e:370:7334",
        "FE80:0:0:0:2AA:FF:FE9A:4CA2",
    ],
    "date": [
        "2020-02-29",
        "31.12.1999",
        "07/04/1976",
        "25/12/2001",
        "1999/01/02",
        "25-12-2001",
        "12-25-2001",
    ],
    "phone": ["+1 (136) 555-0179", "212-555-0147", "+49 30 5550123", "+442079460958"],
}
NON_PII_VALUES = [
    "4111111111111112",
    "DE00370400440532013000",
    "666-45-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
]
NON_PII_VALUES += [
    "version 2.0",
    "a@b",
    "12345",
    "ab4111111111111111cd",
    "3.4111111111111111",
]
NON_PII_VALUES += [
    "BE69 5390 0754 7034",
    "2020:12:30",
    "2001::db8::1",
    "2000::0",
    "Face::add",
    "30 Feb 2020",
]


def shape(text):
    if ":" in text:
        return re.sub(
            "[0-9A-F]" if text.isupper() else "[0-9a-f]",
            "F" if text.isupper() else "f",
            text,
        )
    return re.sub(
        r"[^\W\d]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "9", text),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 256, 1000])
def test_permutation_is_single_cycle(size):
    seen, value = set(), 0
    while value not in seen:
        seen.add(value)
        value, previous = FORWARD.move(value, size, "test"), value
        assert BACKWARD.move(value, size, "test") == previous
    assert seen == set(range(size))


@pytest.mark.parametrize(
    "kind, value",
    [(kind, value) for kind, values in PII_VALUES.items() for value in values],
)
def test_pseudonym_preserves_format_and_validity(kind, value):
    text = f"See ({value}), or {value}."
    replaced, counts = replace_values(text, FORWARD)
    pseudonym = replace_values(value, FORWARD)[0]
    assert counts == {kind: 2} and replaced == f"See ({pseudonym}), or {pseudonym}."
    assert pseudonym != value and shape(pseudonym) == shape(value)
    assert replace_values(replaced, BACKWARD) == (text, counts)
    assert replace_values(value, KeyedCycle(b"another made-up key"))[0] != pseudonym


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_invalid_values_are_unchanged(text):
    assert replace_values(text, FORWARD)[0] == text


def test_adjacent_values_are_replaced_independently():
    values = [value for values in PII_VALUES.values() for value in values]
    for left in values + NON_PII_VALUES:
        for right in values:
            expected = f"{replace_values(left, FORWARD)[0]} {replace_values(right, FORWARD)[0]}"
            assert replace_values(f"{left} {right}", FORWARD)[0] == expected


@settings(deadline=None, database=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT00:00",
        "%m-%d-%Y",
    ]
    # "May" is parsed as a full month name, so its pseudonym is not abbreviated.
    formats += [] if day.month == 5 else ["%b %d, %Y", "%d %b %Y", "%d-%b-%Y"]
    pseudonyms = {
        datetime.strptime(replace_values(day.strftime(fmt), FORWARD)[0], fmt).date()
        for fmt in formats
    }
    assert len(pseudonyms) == 1 and day not in pseudonyms


@settings(deadline=None, database=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_textual_dates_preserve_format(day):
    def format_variants(dt):
        suffix = (
            "th"
            if dt.day // 10 == 1 or not 0 < dt.day % 10 < 4
            else ["st", "nd", "rd"][dt.day % 10 - 1]
        )
        formats = [
            f"%B {dt.day}{suffix}, %Y",
            f"{dt.day}{suffix} of %B %Y",
            f"%B {dt.day} %Y",
            f"%b. {dt.day}, %Y",
        ]
        return [
            *map(dt.strftime, [*formats, "%Y.%m.%d"]),
            dt.strftime(f"{dt.day} %B, %Y").upper(),
        ]

    pseudonym = date.fromisoformat(replace_values(day.isoformat(), FORWARD)[0])
    assert [
        replace_values(variant, FORWARD)[0] for variant in format_variants(day)
    ] == format_variants(pseudonym)


def test_detects_card_preceded_by_number():
    card = "4111 1111 1111 1111"
    replaced = [
        replace_values(f"since {year} {card}", FORWARD) for year in range(2000, 2030)
    ]
    assert all(card not in text and counts == {"card": 1} for text, counts in replaced)
    assert (
        sum(text.endswith(replace_values(card, FORWARD)[0]) for text, _ in replaced)
        == 27
    )


def test_detects_phone_number_with_extension():
    assert (
        replace_values("212-555-0147x12", FORWARD)[0]
        == f"{replace_values('212-555-0147', FORWARD)[0]}x12"
    )


def test_email_local_part_includes_apostrophes_but_not_enclosing_quotes():
    address = "sean.o'neill@example.org"
    pseudonym = replace_values(address, FORWARD)[0]
    assert "sean" not in pseudonym and shape(pseudonym) == shape(address)
    assert replace_values(pseudonym, BACKWARD)[0] == address
    assert (
        replace_values("b'ada@example.org'", FORWARD)[0]
        == f"b'{replace_values('ada@example.org', FORWARD)[0]}'"
    )


def test_card_and_phone_pseudonyms_are_consistent_across_formats():
    for variants in (
        ["4111111111111111", "4111 1111 1111 1111"],
        ["+1 (212) 555-0147", "212.555.0147"],
    ):
        assert (
            len(
                {
                    re.sub(r"\D", "", replace_values(value, FORWARD)[0])[-10:]
                    for value in variants
                }
            )
            == 1
        )


def test_ipv6_pseudonym_is_consistent_across_compressed_and_exploded_forms():
    address = ip_address("2001:db8::8a2e:370:7")
    variants = address.compressed, address.exploded, address.exploded.upper()
    pseudonyms = {
        ip_address(replace_values(variant, FORWARD)[0]) for variant in variants
    }
    assert len(pseudonyms) == 1 and address not in pseudonyms


@pytest.mark.parametrize("following", ["12 times", "2020", "BIC", "EUR 500"])
def test_grouped_iban_match_excludes_trailing_text(following):
    for iban in PII_VALUES["iban"]:
        assert (
            replace_values(f"{iban} {following}", FORWARD)[0]
            == f"{replace_values(iban, FORWARD)[0]} {following}"
        )


def test_query_reversibly_pseudonymises_sample_corpus(spark, sample_dir, sample_texts):
    with session_settings(spark, {PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result_df = pseudonymised_documents(spark, sample_dir)
    rows = collect_by_id(result_df)
    restored = collect_by_id(pseudonymise(result_df, KEY, restore=True))
    assert {doc_id: row["text"] for doc_id, row in restored.items()} == sample_texts
    assert any(row["n_replaced"] for row in rows.values())
    for doc_id, text in sample_texts.items():
        assert (rows[doc_id]["text"] == text) == (rows[doc_id]["n_replaced"] == 0)
        pii_values = re.findall(
            r"\b[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+", text
        )
        assert not any(value in rows[doc_id]["text"] for value in pii_values)


def test_handles_edge_case_rows_and_empty_table(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1" * 300_000,
        "a." * 200_000 + "@",
        "8.8.8.8",
        "8.8.8.8",
    ]
    docs_df = create_documents_df(spark, texts, [None] * len(texts), clashing=["N_IP"])
    rows = rows_of(pseudonymise(docs_df.withColumn("original", docs_df["text"]), KEY))
    assert len(rows) == len(texts)
    for row in rows:
        is_ip_address = row["original"] == "8.8.8.8"
        assert (row["n_ip"], row["n_replaced"], row["text"] != row["original"]) == (
            is_ip_address,
        ) * 3
    assert pseudonymise(create_documents_df(spark, []), KEY).count() == 0


def test_warns_when_using_public_default_key(spark):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        assert pseudonym_key(spark)
