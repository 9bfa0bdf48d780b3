"""Pattern spans match a reference regex search, and the Markov models distinguish held-out keys from identifiers."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.queries import secret_spans
from riskloom.llm.secret_scan import (
    ALPHABET,
    fit_randomness_model,
    generate_labelled_samples,
    scan_secrets,
)
from riskloom.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
    write_table,
)
from tests.support import rows_of

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
# All credentials in this file are synthetic test data.
FRAGMENTS = [
    "Token",
    "API_KEY",
    "passwd",
    "ſecret",
    ": ",
    "=",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "é",
    "abc",
    "hunter22",
]
FRAGMENTS += ["AKIA", "ABCDEFGH12345678", "0123456789ab", "token: ", "secret='"]


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        generate_labelled_samples(
            create_documents_df(
                spark, [generate_text(80, seed) for seed in range(100)]
            ),
            keys=1000,
        )
    )


def test_query_matches_reference_on_sample_corpus_and_edge_cases(
    spark, tmp_path, sample_texts
):
    rng = random.Random(1)
    texts = [
        *sample_texts.values(),
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        f"😀 token = {'ab' * 12} " * 3000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    result_df = secret_spans(
        spark,
        write_table(
            create_documents_df(spark, texts, clashing=["Secrets", "spans"]), tmp_path
        ),
    )
    rows = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        row, expected = rows[doc_id], reference_spans(text)
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [
            kind_counts[kind] for kind, *_ in RULES
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_query_reports_full_assignment_spans_and_filters_by_value_length(
    spark, tmp_path
):
    texts = ["é passwd=hunter", "password = short", f"token: '{'a' * 24}'"]
    rows = collect_by_id(
        secret_spans(spark, write_table(create_documents_df(spark, texts), tmp_path))
    )
    for doc_id, spans in enumerate(["assign:2:15", "", "assign:0:32,hex:8:32"]):
        assert rows[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_log_likelihood_ratio_matches_smoothed_markov_chains(spark):
    samples = [
        ("x9Q/", True),
        ("9Qx", True),
        ("name", False),
        ("a é b", False),
        (None, True),
        ("", False),
        ("z", None),
    ]
    fitted_model = fit_randomness_model(
        create_local_df(spark, samples, "token string, is_secret boolean")
    )

    def log_likelihood(token, training_tokens):
        transitions = [
            pair for sample in training_tokens for pair in zip("^" + sample, sample)
        ]
        totals = Counter(prev_char for prev_char, _ in transitions)
        probs = (
            (transitions.count(pair) + 0.5) / (totals[pair[0]] + len(ALPHABET) / 2)
            for pair in zip("^" + token, token)
        )
        return sum(map(math.log2, probs))

    tokens_df = create_local_df(
        spark, [("x9Qx",), ("name-ab",), ("Z",)], "token string"
    )
    for token, ratio in tokens_df.select(
        "token", fitted_model.log_likelihood_ratio(F.col("token"))
    ).collect():
        assert ratio == pytest.approx(
            log_likelihood(token, ["x9Q/", "9Qx"])
            - log_likelihood(token, ["name", "ab"]),
            abs=1e-3,
        )


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [ALPHABET, string.ascii_letters + string.digits, "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 60
    ]
    identifiers = [
        sep.join(generate_words(6, f"held out {n}"))
        for n in range(60)
        for sep in ("", "_", "-")
    ]
    identifiers += [
        "getElementsByClassName",
        "MAXIMUM_RETRY_ATTEMPTS",
        "internationalization",
        "1234567890123456",
    ]
    rows = rows_of(
        scan_secrets(
            create_documents_df(spark, [f"é {token}." for token in keys + identifiers]),
            model,
        )
    )
    spans = {
        row["text"][2:-1]: [span for span in row["secrets"] if span["kind"] == "random"]
        for row in rows
    }
    assert sum(
        spans[key] == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
        for key in keys
    ) >= 0.97 * len(keys)
    assert [identifier for identifier in identifiers if spans[identifier]] == []


def test_handles_duplicate_rows_and_empty_table(spark, model, tmp_path):
    docs_df = create_documents_df(spark, ["passwd=hunter22"] * 2, [None] * 2)
    actual = [row["secrets"] for row in rows_of(scan_secrets(docs_df, model))]
    assert actual == [[{"kind": "assign", "start": 7, "end": 15}]] * 2
    assert (
        secret_spans(
            spark, write_table(create_documents_df(spark, []), tmp_path)
        ).count()
        == 0
    )
