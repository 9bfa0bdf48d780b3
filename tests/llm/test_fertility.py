"""Test that text metrics match reference counts and that quality thresholds reject junk while keeping prose."""

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.fertility import (
    Tokenisers,
    _count_repeated_words,
    evaluate_quality,
    measure_texts,
)
from riskloom.llm.inputs import BYTE_LEVEL_RANKS, PIECE_MODEL, tokeniser_file
from riskloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
)
from tests.support import rows_of

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def tokenisers():
    return Tokenisers.load(
        tokeniser_file(PIECE_MODEL), tokeniser_file(BYTE_LEVEL_RANKS)
    )


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_text_metrics_match_reference_on_edge_cases(spark, tokenisers):
    reference_tokeniser = SentencePieceProcessor(model_proto=tokenisers.piece_model)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        "x y z\n\n \nx y z\r\nx y z\n \n",
        "<b>#1 & 50%|$*",
        generate_text(300, 1) * 3000,
    ]
    rows = rows_of(
        measure_texts(
            create_documents_df(spark, texts, clashing=["Script"]), tokenisers
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(text)
        if len(text) > 1000:
            continue
        token_ids = [
            token
            for word in WORD_PATTERN.findall(text)
            for token in reference_tokeniser.encode(word)
        ]
        metrics = [
            row["chars_per_token"],
            row["byte_fallback_share"],
            row["token_entropy"],
        ]
        assert row["n_tokens"] == len(token_ids)
        if token_ids:
            entropy = -sum(
                n / len(token_ids) * math.log2(n / len(token_ids))
                for n in Counter(token_ids).values()
            )
            n_fallbacks = sum(map(reference_tokeniser.is_byte, token_ids))
            assert metrics == pytest.approx(
                [
                    row["word_chars"] / len(token_ids),
                    n_fallbacks / len(token_ids),
                    entropy,
                ]
            )
        else:
            assert metrics == [None] * 3


def test_repeated_word_count_is_exact_with_millions_of_distinct_words():
    word_ids = np.array([0, 5, 6, 1 << 20, 5, 6, 7, 8, 9, 7, 8, 9])
    assert _count_repeated_words(word_ids, 1 << 22) == 6


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    rows = collect_by_id(quality_verdicts(spark, data_dir))
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        row, counts = rows[doc["doc_id"]], reference_counts(doc["text"])
        assert [row[name] for name in COUNT_COLUMNS] == counts
        assert row["base_failed"] == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in labels
        if not rows[label["doc_id"]]["base_failed"]
    ]
    assert np.mean([row["kept"] for is_good, row in labelled_rows if is_good]) >= 0.99
    assert (
        np.mean([row["kept"] for is_good, row in labelled_rows if not is_good]) <= 0.1
    )


def test_quality_thresholds_are_per_language_and_script(spark, tokenisers):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(200, seed, lang), "")
        for lang in ("en", "de", "ru")
        for seed in range(25)
    ]
    rows += [
        (None, generate_text(200, "no label", "de"), ""),
        ("rare", generate_text(200, "rare"), ""),
    ]
    rows += [
        ("el", " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(99)), "")
    ]
    # Synthetic low-quality documents.
    rows += [
        ("en", " | ".join(generate_words(200, "table")), "low_collision_entropy")
    ] * 40
    rows += [
        (
            "en",
            " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(200)),
            "low_chars_per_token",
        )
    ]
    rows += [
        (
            "en",
            " ".join(
                word + chr(rng.randrange(0x1F900, 0x1F9FF))
                for word in generate_words(200, 1)
            ),
            "byte_fallback",
        )
    ]
    langs, texts, expected_reasons = zip(*rows)
    results = collect_by_id(
        evaluate_quality(
            create_documents_df(spark, texts, langs=langs, clashing=["kept", "bands"]),
            tokenisers,
        )
    )
    for doc_id, reason in enumerate(expected_reasons):
        assert (
            results[doc_id]["kept"] == (not reason)
            and reason in results[doc_id]["reasons"]
        )


def test_rows_without_words_and_empty_tables(spark, tokenisers):
    result_df = evaluate_quality(
        create_documents_df(spark, [None, "", ""], [None, 1, 1], [None] * 3), tokenisers
    )
    assert [
        (row.n_words, row.base_failed, row.kept) for row in result_df.collect()
    ] == [(0, True, False)] * 3
    assert evaluate_quality(create_documents_df(spark, []), tokenisers).count() == 0
