"""Repeated-passage removal matches a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.batches import sliding_uint64
from riskloom.llm.queries import repeated_passages
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.suffixes import unique_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import rows_of


def brute_force(texts, window_size):
    """Return the retained bytes and maximal removed byte ranges for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    results = {}
    for text, content in zip(texts, contents):
        removed_mask = np.zeros(len(content), bool)
        for i in range(len(content) - window_size + 1):
            if counts[content[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        results[text] = kept_bytes, [
            {"start": start, "end": end} for start, end in spans.tolist()
        ]
    return results


def assert_matches_brute_force(docs_df, texts, window_size, **options):
    expected = brute_force(texts, window_size)
    rows = rows_of(remove_repeats(docs_df, window_size, **options))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    for row in rows:
        assert (row["kept_bytes"], row["removed"]) == expected[row["text"]]
        assert row["n_bytes"] == len((row["text"] or "").encode())
    return rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=150),
    st.integers(1, 20),
)
def test_radix_sort_separates_unique_and_repeated_windows(values, window_size):
    data = bytes(values)
    starts = np.arange(len(values) - window_size + 1)
    counts = Counter((i % 2, data[i : i + window_size]) for i in starts)
    unique_mask = unique_windows(
        sliding_uint64(np.frombuffer(data, np.uint8)), starts, starts % 2, window_size
    )
    assert unique_mask.tolist() == [
        counts[i % 2, data[i : i + window_size]] == 1 for i in starts
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_texts):
    expected = brute_force(list(sample_texts.values()), 200)
    rows = collect_by_id(repeated_passages(spark, sample_dir))
    assert rows.keys() == sample_texts.keys() and any(
        row["n_spans"] > 1 for row in rows.values()
    )
    for doc_id, text in sample_texts.items():
        (kept_bytes, removed_spans), size = expected[text], len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(rows[doc_id].values()) == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            digest,
        ]


def test_handles_boundary_and_edge_case_rows(spark):
    passage = generate_text(200, "passage")
    long_text = generate_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"A{passage[:200]}B",
            f"C{passage[:200]}D",
            f"A{passage[300:499]}B",
            f"C{passage[300:499]}D",
        ],
        *[passage[600:700], passage[700:800], passage[600:800]],
        *[
            "short copy",
            "short copy",
            generate_text(80, "twice"),
            generate_text(80, "twice"),
        ],
        *[
            "z" * 200,
            "y" * 201,
            "ab" * 150,
            f"é{generate_text(60, 1, 'ru')}é",
            f"ѩ{generate_text(60, 1, 'ru')}è",
        ],
        *[
            long_text,
            f"<{long_text[65_400:65_800]}>",
            f"{generate_text(70, 'own')} | {generate_text(70, 'own')}",
        ],
    ]
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(texts))]
    docs_df = create_documents_df(
        spark, texts, ids, clashing=["key", "removed", "N_BYTES", "ranges", "a.b"]
    )
    assert {row["key"] for row in assert_matches_brute_force(docs_df, texts, 200)} == {
        "extra"
    }


@pytest.mark.parametrize("window", [7, 40])
def test_splitting_skewed_buckets_preserves_result(spark, as_if_huge, window):
    rng = random.Random(1)
    shared = generate_text(12, "everywhere")
    texts = [
        f"{generate_text(rng.randint(0, 9), n)}{shared[rng.randint(0, 30):]}{generate_text(5, -n)}"
        for n in range(150)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(4)] + [
        generate_text(30, "copy")
    ] * 60
    assert_matches_brute_force(
        create_documents_df(spark, texts), texts, window, bucket_runs=5
    )


def test_handles_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
