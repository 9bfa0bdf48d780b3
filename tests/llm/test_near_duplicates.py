"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.components import connected_components
from riskloom.llm.lsh_forest import LshForest
from riskloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskloom.llm.queries import near_duplicate_groups
from riskloom.llm.statements import NEAR_DUPLICATE_GROUPS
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
from tests.support import rows_of, session_settings


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in reference_connected_components(
            shingle_sets, edges
        ).items()
    }


def generate_near_duplicate_corpus():
    """Generate variants near the similarity threshold, templated texts, a chain of overlaps and exact duplicates."""
    original = generate_text(150, "original")
    template = generate_text(64, "template")
    chain = generate_words(400, "chain")
    return [
        original,
        *(replace_words(original, 1 + seed % 8, seed) for seed in range(160)),
        *(f"{template} {generate_text(4 + seed % 25, seed)}" for seed in range(120)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *[generate_text(40, "copy")] * 100,
    ]


def test_query_matches_duckdb_and_brute_force_on_sample_corpus(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(near_duplicate_groups(spark, sample_dir))
    assert (
        actual
        == brute_force(sample_texts)
        == run_duckdb_query(NEAR_DUPLICATE_GROUPS, sample_dir)
    )


def test_matches_brute_force_for_dense_clusters_and_edge_cases(spark):
    boundary_words = generate_words(44, "tie")
    long_text = generate_text(20_000, "long")
    texts = [
        *generate_near_duplicate_corpus(),
        *EDGE_CASE_TEXTS,
        None,
        "",
        "One Two",
        "one\ttwo ",
        "É",
        "é",
        long_text,
        replace_words(long_text, 99, 1),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    docs_df = create_documents_df(
        spark, texts, clashing=["key", "paths", "KEPT", "first"]
    )
    assert collect_by_id(group_near_duplicates(docs_df)) == brute_force(
        dict(enumerate(texts))
    )


def test_groups_are_independent_of_neighbour_and_block_counts(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_PARTNERS_PER_BLOCK", 4)
    texts = generate_near_duplicate_corpus()[::3]
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), LshForest(neighbours=0)
    )
    assert collect_by_id(groups_df) == brute_force(dict(enumerate(texts)))


def test_frequent_shingle_is_split_into_blocks_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PARTNERS_PER_BLOCK", 10)
    postings_df = spark.range(100).selectExpr(
        "7L AS shingle", "id AS node", "50 AS size", "160 - id AS reach"
    )
    cross_component_df = near_duplicates._cross_component_postings(
        postings_df, spark.range(97).selectExpr("id AS node", "0L AS component")
    )
    rows = rows_of(near_duplicates._pair_across_components(cross_component_df))
    expected = [
        (node, other) for node in (97, 98, 99) for other in range(100) if other != node
    ]
    assert sorted((row["node"], row["partner"]["node"]) for row in rows) == expected
    assert max(Counter(row["block"] for row in rows).values()) < len(rows) / 4


def test_skewed_node_pairs_are_verified_across_partitions(spark, as_if_huge):
    shingle_sets_df = spark.range(401).selectExpr(
        "id AS node", "sequence(1L, if(id % 4 = 1, 9L, 20L)) AS shingles"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges_df = near_duplicates._verify_candidate_pairs(
            spark.range(400).selectExpr("id AS a", "400L AS b"), shingle_sets_df, 75
        )
        rows = rows_of(edges_df.selectExpr("a", "spark_partition_id() AS task"))
    assert sorted(row["a"] for row in rows) == [
        node for node in range(400) if node % 4 != 1
    ]
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 2


def test_lsh_forest_candidates_are_bounded_and_cover_all_near_duplicates(spark):
    original = generate_text(300, "original")
    forest = LshForest()
    texts = [replace_words(original, 2, seed) for seed in range(300)] + [
        generate_text(300, seed) for seed in range(50)
    ]
    nodes_df = forest.with_paths(create_documents_df(spark, texts)).selectExpr(
        "doc_id AS node", "paths"
    )
    pairs = forest.nearest_pairs(forest.shared_entries(nodes_df)).collect()
    assert len(pairs) <= 300 * forest.neighbours and {
        node for pair in pairs for node in pair
    } == set(range(300))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_text(90, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, replace_words(text_a, 1, 1)),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    ids, texts = zip(*rows, (8, None), (9, None))
    docs_df = create_documents_df(spark, texts, ids, clashing=["first", "key"])
    deduplicated_rows = rows_of(drop_near_duplicates(docs_df))
    assert Counter(row["doc_id"] for row in deduplicated_rows) == {
        5: 2,
        None: 1,
        8: 1,
        9: 1,
    }
    assert all(
        list(row) == docs_df.columns and row["first"] == "extra"
        for row in deduplicated_rows
    )


def test_empty_table(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_connected_components_on_chain_star_and_random_graphs(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(1000, 1000 - n) for n in range(1, 80)]
        + [(7000, 7000)]
    )
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))
