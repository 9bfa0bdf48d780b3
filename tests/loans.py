"""Synthetic loans with a learnable default signal, for testing models and training jobs."""

from typing import NamedTuple

import numpy as np

from riskloom.operators.examples import Examples
from riskloom.operators.frames import create_local_df
from riskloom.schema import FEATURES
from riskloom.session import checkpoint_frame
from tests.brute_force import sigmoid
from tests.odd_tables import HEADER
from tests.support import write_tables


class Loans(NamedTuple):
    """Prepared loans as arrays; `row_no` is each loan's index in the unfiltered dataset."""

    row_no: np.ndarray
    split: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    def where(self, mask):
        return Loans(*(column[mask] for column in self))

    def of_split(self, split):
        return self.where(self.split == split)

    def complete(self):
        return self.where(np.isfinite(self.features).all(axis=1))


def generate_prepared_loans(count=2500, seed=1):
    """Generate loans with 9 numeric and 15 indicator features, including NaNs, infinities, outliers and duplicates."""
    rng = np.random.default_rng(seed)
    features = np.hstack(
        [
            rng.normal(size=(count, 9)),
            np.where(rng.random((count, 15)) < 0.3, 1.5, -0.65),
        ]
    )
    logits = (
        0.8 * features[:, :5].sum(axis=1) + 0.7 * features[:, 5] * features[:, 9] - 2.2
    )
    labels = (rng.random(count) < sigmoid(logits)).astype(int)
    for edge_value in (np.nan, np.inf, -np.inf, 12.0):
        features[
            rng.integers(count, size=count // 80), rng.integers(9, size=count // 80)
        ] = edge_value
    features[:40] = np.nan_to_num(features[0], posinf=0, neginf=0)
    return Loans(
        np.arange(count),
        np.where(rng.random(count) < 0.75, "train", "test"),
        features,
        labels,
    )


def write_prepared_tables(data_dir, loans, **other_tables):
    """Write `loans` as input tables, plus rows that must be ignored: unknown split, invalid label or no join match."""
    feature_rows = [
        {"row_no": row_no, "split": split, **dict(zip(FEATURES, values))}
        for row_no, split, values in zip(
            loans.row_no.tolist(), loans.split.tolist(), loans.features.tolist()
        )
    ]
    feature_rows += [
        {**feature_rows[0], "row_no": -1, "split": "spare"},
        {**feature_rows[0], "row_no": -2},
        {"row_no": -3, "split": "train"},
    ]
    labels = [
        *zip(loans.row_no.tolist(), loans.labels.tolist()),
        (-1, 1),
        (-2, 9),
        (-4, 0),
    ]
    label_rows = [{"row_no": row_no, "defaulted": label} for row_no, label in labels]
    return write_tables(
        data_dir,
        {"feature_rows": feature_rows, "label_rows": label_rows, **other_tables},
    )


def as_examples(spark, loans, num_partitions=3):
    """Convert `loans` to estimator input, with features named f0, f1 and so on."""
    features = np.where(np.isfinite(loans.features), loans.features, None).tolist()
    rows = zip(
        loans.row_no.tolist(), loans.split.tolist(), features, loans.labels.tolist()
    )
    df = create_local_df(
        spark,
        rows,
        "row_no bigint, split string, features array<double>, defaulted int",
    )
    feature_names = [f"f{i}" for i in range(loans.features.shape[1])]
    return Examples.of(
        checkpoint_frame(df.repartition(num_partitions)), ["row_no"], feature_names
    )


def generate_csv_lines(count, seed=1):
    """Generate raw CSV lines with a few missing values, an unlabelled loan and an unterminated quoted field."""
    loans = generate_prepared_loans(count, seed)
    rng = np.random.default_rng(seed)
    lines = [HEADER]
    for row_no, values, label in zip(loans.row_no, loans.features, loans.labels):
        numbers = [
            f"{50 + 10 * value:.3f}" if np.isfinite(value) else "N/A"
            for value in values[:9]
        ]
        flags = ["Yes" if value > 0 else " no" for value in values[9:12]]
        levels = rng.choice(["First", "SECOND ", '"Third, mixed"', ""], size=4)
        lines.append(
            ",".join(
                [str(seed * count + row_no), *numbers, *flags, *levels, str(label)]
            )
        )
    return [*lines, lines[1], lines[2][:-1], '7,"cut off']
