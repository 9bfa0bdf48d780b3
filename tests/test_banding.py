"""Weight of evidence (WoE) results match a pandas reference that uses the same binning."""

import numpy as np
import pandas as pd

from riskloom.queries.applications import attribute_information_values
from riskloom.schema import ATTRIBUTE_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS
from tests.support import run_reference_sql


def assign_bands(values):
    non_null = values.dropna()
    if values.name in NUMERIC_COLUMNS:
        deciles = {
            non_null.sort_values().iloc[(decile * len(non_null) - 1) // 10] + 0.0
            for decile in range(1, 10)
        }
        bin_edges = sorted(deciles - {non_null.max()})
        bands = pd.cut(
            non_null,
            [-np.inf, *bin_edges, np.inf],
            labels=[*(f"up to {edge}" for edge in bin_edges), "(higher)"],
        )
    elif values.name in FLAG_COLUMNS:
        bands = non_null.map({True: "true", False: "false"})
    else:
        bands = non_null.where(
            non_null.map(non_null.value_counts()) >= len(values) / 100, "(other)"
        )
    return bands.astype(str).reindex(values.index, fill_value="(missing)")


def test_bands_and_woe_match_pandas_for_every_attribute(spark, odd_dir):
    loans = pd.DataFrame(run_reference_sql("clean_applications", odd_dir)).query(
        "defaulted in (0, 1)"
    )
    results = (
        attribute_information_values(spark, odd_dir)
        .toPandas()
        .set_index(["column_name", "band"])
        .sort_index()
    )
    assert ("loan_purpose", "(other)") in results.index
    for name in ATTRIBUTE_COLUMNS:
        counts = pd.crosstab(assign_bands(loans[name]), loans.defaulted)
        actual = results.loc[name]
        proportions = (counts / counts.sum()).clip(lower=1e-4)
        woe = np.log(proportions[0] / proportions[1])
        assert actual.n_rows.to_dict() == counts.sum(axis=1).to_dict()
        np.testing.assert_allclose(actual.default_rate, counts[1] / counts.sum(axis=1))
        np.testing.assert_allclose(actual.weight_of_evidence, woe)
        np.testing.assert_allclose(
            actual.information_value, (proportions[0] - proportions[1]) @ woe
        )
