"""Tests for random forests and boosted trees: structure, reproducibility, and scoring with saved models."""

from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import catalogue
from riskloom.models.trees import Node, _FlatTrees
from riskloom.plans import recipes
from riskloom.queries import scoring, training
from riskloom.schema import FEATURES
from tests import brute_force
from tests.loans import as_examples, generate_prepared_loans, write_prepared_tables
from tests.support import assert_same_rows, run_reference_sql, rows_of

LOANS = generate_prepared_loans(1500)
TRAIN = LOANS.of_split("train")
TEST = LOANS.of_split("test")


@pytest.fixture(scope="module")
def examples(spark):
    return as_examples(spark, LOANS)


def compute_margins(model, loans):
    return brute_force.leaf_sums(model.nodes, model.feature_names, loans.features)


@pytest.mark.parametrize(
    "recipe", [recipes.BOOST, recipes.EARLY_BOOST], ids=lambda config: config.model_name
)
def test_boosting_matches_reference_implementation(spark, recipe):
    binned = np.where(
        np.isfinite(TRAIN.features), TRAIN.features.clip(-1, 1).round(0), np.nan
    )[:, :12]
    binned[(TRAIN.labels == 1) & (TRAIN.row_no % 4 == 0), 6] = np.nan
    loans = TRAIN._replace(features=binned)
    estimator = replace(recipe.estimator, rounds=10, patience=None)
    model = estimator.fit(as_examples(spark, loans)).model

    hashes = (
        spark.range(len(LOANS.labels))
        .selectExpr(f"xxhash64(id, {estimator.seed})")
        .toArrow()[0]
        .to_numpy()
    )
    row_hashes = hashes[loans.row_no].astype(np.uint32)
    rng = np.random.default_rng(estimator.seed)
    samples = []
    for _ in range(estimator.rounds):
        columns = np.sort(rng.permutation(12)[: int(estimator.feature_share * 12)])
        samples.append(
            (
                row_hashes * np.uint32(rng.integers(2**32) | 1)
                < int(estimator.row_share * 2**32),
                columns,
            )
        )
    expected = brute_force.boosted_margins(binned, loans.labels, estimator, samples)
    np.testing.assert_allclose(compute_margins(model, loans), expected, atol=1e-5)
    assert estimator.depth == 4 and {node.missing_left for node in model.nodes} == {
        None,
        True,
        False,
    }


def test_vectorized_shallow_tree_scoring_matches_traversal(monkeypatch):
    rng, nodes = np.random.default_rng(3), []
    for tree_no in range(120):
        first_leaf = 1 << tree_no % 7
        for node_no in range(1, 2 * first_leaf):
            name = rng.choice(["a", "b", "gone"], p=[0.49, 0.49, 0.02])
            cutoff = rng.choice([-1.0, 0.0] * 20 + [None])
            is_leaf = node_no >= first_leaf or rng.random() < 0.1
            split = () if is_leaf else (name, cutoff, rng.choice([True, False, None]))
            if rng.random() < 0.97:
                nodes.append(
                    Node(
                        tree_no,
                        node_no,
                        *split,
                        leaf_value=rng.choice([*range(20), None]),
                    )
                )
    matrix = rng.choice([-np.inf, -1, -0.5, 0, 1, np.nan], (200, 2))
    vectorized = _FlatTrees(nodes, ["a", "b"])
    monkeypatch.setattr(traversal := _FlatTrees(nodes, ["a", "b"]), "_shallow", {})
    assert 40 < len(vectorized._shallow) < 120
    np.testing.assert_array_equal(
        list(vectorized.leaf_values(matrix)), list(traversal.leaf_values(matrix))
    )


def test_forest_node_statistics_match_training_data(spark, tmp_path):
    nodes = [
        Node(*row)
        for row in training.forest_model_nodes(
            spark, write_prepared_tables(tmp_path, LOANS)
        ).collect()
    ]
    node_masks = brute_force.compute_node_masks(nodes, FEATURES, TRAIN.features)
    weights = 1 / np.bincount(TRAIN.labels)[TRAIN.labels]
    assert set(node_masks) == {node[:2] for node in nodes}
    for node in nodes:
        mask = node_masks[node.tree_no, node.node_no]
        assert node.n_rows == mask.sum() >= 10 and node.node_no < 512
        if node.feature_name is None:
            assert node.leaf_value == pytest.approx(
                np.average(TRAIN.labels[mask], weights=weights[mask]), abs=1e-12
            )
    assert (
        len(
            {
                frozenset(node[1:] for node in nodes if node.tree_no == tree_no)
                for tree_no in range(1, 51)
            }
        )
        == 50
    )


@pytest.mark.parametrize(
    "query", [scoring.score_linear_models, scoring.score_tree_models]
)
def test_scores_all_models_when_catalogue_needs_multiple_passes(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(catalogue, "MODELS_PER_PASS", 2)
    assert_same_rows(
        rows_of(query(spark, odd_dir)), run_reference_sql(query.__name__, odd_dir)
    )


def test_permutation_importance_matches_loss_increase_from_cyclic_shift(
    spark, tmp_path
):
    nodes = [
        Node(1, 1, "age", 0.5, True),
        Node(1, 2, leaf_value=-0.6),
        Node(1, 3, leaf_value=0.9),
    ]
    model = {
        "model_id": 1,
        "model_name": "stump",
        "model_kind": "boost",
        "intercept": 0.0,
        "threshold": 0.5,
    }
    tree_nodes = [{"model_id": 1, **node._asdict()} for node in nodes]
    data_dir = write_prepared_tables(
        tmp_path, LOANS, saved_models=[model], tree_nodes=tree_nodes
    )
    importance = (
        scoring.permutation_importance(spark, data_dir)
        .toPandas()
        .set_index("feature_name")
    )

    hashes = (
        spark.range(len(LOANS.labels))
        .selectExpr("xxhash64(42, id) AS draw")
        .toPandas()
        .draw.to_numpy()
    )
    ordered = TEST.where(np.argsort(hashes[TEST.row_no]))
    for column, shift in ("intact_loss", 0), ("permuted_loss", -1):
        scores = brute_force.sigmoid(
            brute_force.leaf_sums(
                nodes, FEATURES, np.roll(ordered.features, shift, axis=0)
            )
        )
        losses = brute_force.log_losses(ordered.labels, scores)
        assert importance[column]["age"] == pytest.approx(
            np.mean([losses[ordered.labels == y].mean() for y in (0, 1)])
        )
    assert importance.feature_rank["age"] == 1
    np.testing.assert_allclose(
        importance.loss_increase[list(FEATURES[1:])], 0, atol=1e-12
    )


def test_permutation_importance_counts_unscored_rows_for_malformed_models(
    spark, tmp_path
):
    tree_without_right_leaf = [
        Node(1, 1, "age", 0.5, True),
        Node(1, 2, leaf_value=-0.6),
    ]
    trees = {1: tree_without_right_leaf, 2: [Node(1, 1)]}
    models = [
        {
            "model_id": model_id,
            "model_kind": "boost",
            "intercept": 0.0,
            "threshold": 0.5,
        }
        for model_id in trees
    ]
    tree_nodes = [
        {"model_id": model_id, **node._asdict()}
        for model_id, nodes in trees.items()
        for node in nodes
    ]
    data_dir = write_prepared_tables(
        tmp_path, LOANS, saved_models=models, tree_nodes=tree_nodes
    )
    rows = {
        (row.model_id, row.feature_name): row
        for row in scoring.permutation_importance(spark, data_dir).collect()
    }
    ages = TEST.features[:, 0]
    n_above_cutoff = (np.isfinite(ages) & (ages > 0.5)).sum()
    assert len(rows) == 2 * len(FEATURES) and {row.n_rows for row in rows.values()} == {
        len(ages)
    }
    actual = [
        (rows[key].n_unscored, rows[key].loss_increase)
        for key in [(1, "age"), (1, "income"), (2, "age")]
    ]
    assert actual == [
        (n_above_cutoff, None),
        (n_above_cutoff, pytest.approx(0)),
        (len(ages), None),
    ]
