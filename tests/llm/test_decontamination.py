"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import pyarrow.parquet as pq
import pytest
import regex

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    signature_length,
)
from riskloom.llm.queries import benchmark_contamination
from riskloom.llm.statements import BENCHMARK_CONTAMINATION
from riskloom.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_duckdb_query,
    create_documents_df,
    replace_words,
    generate_text,
    generate_words,
)
from tests.support import rows_of

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force(text, items):
    doc_shingles = shingles(text)
    containments = [
        (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item in items
        if (item_shingles := shingles(item))
    ]
    matches = [
        (item_id, containment)
        for item_id, containment in containments
        if containment >= 0.75
    ]
    item_ids = sorted({item_id for item_id, _ in matches} - {None})
    return [
        item_ids,
        max((containment for _, containment in matches), default=0.0),
        bool(matches),
    ]


def get_contamination_result(row):
    return [row["item_ids"], row["max_containment"], row["contaminated"]]


def test_query_matches_duckdb_and_brute_force_on_sample_corpus(
    spark, sample_dir, sample_texts
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    rows = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert rows == run_duckdb_query(BENCHMARK_CONTAMINATION, sample_dir)
    actual = {doc_id: get_contamination_result(row) for doc_id, row in rows.items()}
    assert actual == {
        doc_id: brute_force(text, items) for doc_id, text in sample_texts.items()
    }
    assert any(contaminated for _, _, contaminated in actual.values())


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_matches_brute_force_for_varied_item_sizes_and_edge_cases(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    items = [
        (size, generate_text(size, size)) for size in (3, 5, 6, 9, 20, 44, 100, 700)
    ]
    items += [
        (1, generate_text(44, 44)),
        (1, generate_text(44, 44)),
        (None, generate_text(30, "no id")),
        (2, None),
        (4, ""),
        (7, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 3).upper(),
        f"{generate_text(15_000, 'a')} {generate_text(9, 9)} {generate_text(15_000, 'b')}",
    ]
    texts += [" ".join(generate_words(44, 44)[:count]) for count in (33, 34)] + [
        ", ".join(generate_words(20, 20)).title()
    ] * 50
    for _, item in items[:-3]:
        replacement_counts = range(0, len(item.split()) // 10 + 1, 1 + len(item) // 400)
        texts += [
            f"{generate_text(50, count)} {replace_words(item, count, count)} {generate_text(9, -count)}"
            for count in replacement_counts
        ]
    ids = [None if i % 7 == 0 else i // 2 for i in range(len(texts))]
    docs_df = create_documents_df(
        spark, texts, ids, clashing=["key", "item_ids", "Contaminated", "hash"]
    )
    rows = rows_of(
        find_contamination(docs_df, create_local_df(spark, items, ITEM_SCHEMA))
    )
    assert len(rows) == len(texts)
    assert [get_contamination_result(row) for row in rows] == [
        brute_force(row["text"], items) for row in rows
    ]


def test_shared_instruction_prefix_generates_no_extra_candidates(spark, monkeypatch):
    instruction = generate_text(20, "instruction")
    candidate_counts = []
    original_candidates = decontamination._candidates

    def candidates_spy(*args):
        pairs_df = original_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    items = [(n, f"{instruction} {generate_text(30 + 3 * n, n)}") for n in range(40)]
    texts = [f"{generate_text(30, -n - 1)} {instruction}" for n in range(40)] + [
        items[0][1],
        replace_words(items[39][1], 7, 1),
    ]
    rows = rows_of(
        find_contamination(
            create_documents_df(spark, texts),
            create_local_df(spark, items, ITEM_SCHEMA),
        )
    )
    assert [get_contamination_result(row) for row in rows] == [
        brute_force(row["text"], items) for row in rows
    ]
    assert candidate_counts == [sum(row["contaminated"] for row in rows)] == [2]


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(20, "item")
    clean_texts = [None, "", generate_text(80, 1), generate_text(80, 1)]
    docs_df = create_documents_df(
        spark,
        [*clean_texts, f"{generate_text(80, 1)} {item}"],
        [1] * 5,
        clashing=["key"],
    )
    clean_df = drop_contaminated(
        docs_df, create_local_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted((row.text for row in clean_df.collect()), key=str) == sorted(
        clean_texts, key=str
    )


def test_empty_tables(spark):
    item = generate_text(20, "item")
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_local_df(spark, [(1, item)], ITEM_SCHEMA),
        ).count()
        == 0
    )
    [row] = rows_of(
        find_contamination(
            create_documents_df(spark, [item]), create_local_df(spark, [], ITEM_SCHEMA)
        )
    )
    assert get_contamination_result(row) == [[], 0.0, False]


def test_signature_length_grows_with_partition_size_until_capped():
    assert [signature_length(size, 75, 1e-9) for size in (1, 8, 32, 64, 1 << 20)] == [
        2,
        4,
        10,
        18,
        18,
    ]
