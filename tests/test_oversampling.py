"""Test SMOTE and its nearest-neighbor search against brute-force pairwise distances."""

import numpy as np
import pytest
from riskloom.queries.features import smote_oversample
from riskloom.sources.stored import StoredTable
from tests.loans import generate_prepared_loans, write_prepared_tables

LOANS = generate_prepared_loans(3000)
TRAIN = LOANS.complete().of_split("train")


def near_neighbor_fraction(samples, loans, minority, tolerance):
    bases = loans.features[samples.base_row_no]
    kth_distances = np.array(
        [np.sort(np.linalg.norm(minority.features - base, axis=1))[5] for base in bases]
    )
    return np.mean(
        np.linalg.norm(bases - loans.features[samples.neighbor_row_no], axis=1)
        <= tolerance * kth_distances
    )


def test_smote_balances_classes_by_interpolating_nearest_neighbors(spark, tmp_path):
    data_dir = write_prepared_tables(tmp_path / "tables", LOANS)
    samples = (
        smote_oversample(spark, data_dir, str(tmp_path)).orderBy("sample_no").toPandas()
    )
    minority = TRAIN.where(TRAIN.labels == 1)
    assert samples.sample_no.tolist() == list(
        range(1, len(TRAIN.labels) - 2 * len(minority.labels) + 1)
    )
    assert (
        set(samples.base_row_no) == set(minority.row_no) >= set(samples.neighbor_row_no)
    )
    assert np.ptp(samples.base_row_no.value_counts()) <= 1
    assert (samples.base_row_no != samples.neighbor_row_no).all() and set(
        samples.defaulted
    ) == {1}
    assert near_neighbor_fraction(samples, LOANS, minority, 1 + 1e-9) == 1
    np.testing.assert_allclose(
        np.quantile(samples.gap, [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.04
    )
    base = LOANS.features[samples.base_row_no]
    neighbor = LOANS.features[samples.neighbor_row_no]
    np.testing.assert_allclose(
        samples.features.tolist(),
        base + samples.gap.to_numpy()[:, None] * (neighbor - base),
    )

    stored_counts = dict(
        StoredTable(spark, f"{tmp_path}/balanced_train")
        .read()
        .groupBy("is_synthetic")
        .count()
        .collect()
    )
    assert stored_counts == {
        True: len(samples),
        False: len(LOANS.of_split("train").labels),
    }
