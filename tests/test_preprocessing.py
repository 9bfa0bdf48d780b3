"""Test CSV preprocessing, the train/test split, and CSV exports without key columns."""

import gzip
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import splitting
from riskloom.operators.cleaning import clean_values
from riskloom.operators.encoding import FeatureSpec, fit_specification
from riskloom.operators.frames import create_local_df
from riskloom.plans.preprocessing import PreparedSets
from riskloom.queries import applications, datasets
from riskloom.schema import (
    ATTRIBUTE_COLUMNS,
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    LOAN_COLUMNS,
    TABLE_SCHEMAS,
)
from riskloom.sources.processed_csv import read_exports, write_exports
from riskloom.sources.stored import StoredTable
from riskloom.sources.text_lines import read_lines
from tests.support import (
    add_rows,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    session_settings,
)


def test_prepared_sets_match_pandas_reference(spark, odd_dir, tmp_path):
    key_columns = ["file_name", "line_no"]
    prepared = pd.DataFrame(
        rows_of(datasets.preprocess_dataset(spark, odd_dir, str(tmp_path)))
    ).set_index(key_columns)

    loans = (
        pd.DataFrame(run_reference_sql("read_dataset_csv", odd_dir))
        .set_index(key_columns)
        .sort_index()
    )
    for name in FLAG_COLUMNS + CATEGORICAL_COLUMNS:
        cleaned = loans[name].str.strip().str.lower()
        loans[name] = (
            cleaned.map({"yes": 1.0, "no": 0.0}) if name in FLAG_COLUMNS else cleaned
        )
    loans = loans.drop_duplicates(list(LOAN_COLUMNS))
    labelled = loans[loans.defaulted.isin([0, 1])]
    features = pd.get_dummies(
        labelled[list(ATTRIBUTE_COLUMNS)],
        columns=list(CATEGORICAL_COLUMNS),
        drop_first=True,
    ).astype(float)
    train = features.loc[prepared.index[prepared.split == "train"]]
    scaled = (features - train.mean()) / train.std(ddof=0).replace(0, 1)

    assert sorted(prepared.index) == list(labelled.index)
    assert (prepared.split == "test").sum() == math.ceil(len(labelled) / 5)
    np.testing.assert_allclose(
        np.array(prepared.features.tolist(), float),
        scaled.loc[prepared.index],
        atol=1e-12,
    )
    assert PreparedSets(spark, str(tmp_path)).examples().feature_names == tuple(
        features.columns
    )
    assert StoredTable(
        spark, f"{tmp_path}/quarantine/unlabelled"
    ).read().count() == len(loans) - len(labelled)
    reason_counts = Counter(
        row.reason
        for row in StoredTable(spark, f"{tmp_path}/quarantine/lines").read().collect()
    )
    assert reason_counts == {
        "bad_number": 16,
        "bad_quoting": 4,
        "no_header": 3,
        "too_long": 1,
    }

    rerun = pd.DataFrame(
        rows_of(datasets.preprocess_dataset(spark, odd_dir, str(tmp_path)))
    ).set_index(key_columns)
    assert rerun.split.to_dict() == prepared.split.to_dict()


def test_extra_numeric_and_boolean_columns_become_features(spark, tmp_path):
    files = {
        "a.csv": [
            "age,default,Split,is.vip,note,blank,huge,mixed,split,",
            "30,0,1,True,x,,1,1,text,1",
            '30,0," 1.0 ",TRUE,y,NA,1,1',
            "30,0,2,true,z,,1e999,1",
            "40,1,NA,false",
            "old,1,rejected,rejected",
        ],
        "b.csv": ["default,age,mixed,defaulted", "1,50,true,7", "0,60,,9", "5,60,,8"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    add_rows(tmp_path, "dataset_lines", lines)
    prepared_df = datasets.preprocess_with_inferred_columns(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    rows = prepared_df.orderBy("file_name", "line_no").collect()
    assert prepared_df.columns == [
        "file_name",
        "line_no",
        "loan_id",
        "defaulted",
        "split",
        "extra_names",
        "features",
    ]
    assert [row.line_no for row in rows] == [2, 4, 5, 2, 3]
    assert {tuple(row.extra_names) for row in rows} == {
        ("defaulted", "is.vip", "split")
    }
    values = pd.DataFrame(
        [[None, 1, 1], [None, 1, 2], [None, 0, None], [7, None, None], [9, None, None]],
        dtype=float,
    )
    train = values[[row.split == "train" for row in rows]]
    scaled = (values - train.mean()) / train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(
        np.array([row.features[12:] for row in rows], float), scaled
    )
    ignored_columns = (
        StoredTable(spark, f"{tmp_path}/output/further_columns")
        .read()
        .where("NOT can_be_scaled")
        .collect()
    )
    inferred_types = {row.column_name: row.kind for row in ignored_columns}
    assert inferred_types == {
        "note": "text",
        "blank": "empty",
        "huge": "text",
        "mixed": "text",
    }


def test_very_long_levels_are_encoded_distinctly_without_collecting_full_values(spark):
    def create_cleaned_df(suffixes):
        rows = [{"loan_purpose": "long " * 200_000 + suffix} for suffix in suffixes]
        return clean_values(
            create_local_df(spark, rows, TABLE_SCHEMAS["loan_applications"])
        )

    spec = FeatureSpec.from_table(fit_specification(create_cleaned_df("ab")))
    encoded = spec.encode(create_cleaned_df("abc")).collect()
    assert len(repr(spec)) < 5000
    assert [(row.features[12:], row.n_unseen) for row in encoded] == [
        ([-1], 0),
        ([1], 0),
        ([-1], 1),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if i % 7 == 3 else f"line {i} " + "é" * (i % 40) for i in range(300)]
    (tmp_path / "nested").mkdir()
    (tmp_path / "plain.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "nested" / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (tmp_path / "ignored.txt").write_text("no CSV file")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [(row.line_no, row.line_text) for row in rows] == 2 * list(
        enumerate(lines, start=1)
    )
    assert {row.file_name for row in rows} == {"plain.csv", "nested/packed.csv.gz"}


def test_read_lines_uses_basename_for_single_file_and_rejects_empty_directory(
    spark, tmp_path
):
    directory = tmp_path / "loans (é) 100%"
    directory.mkdir()
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(directory))
    (directory / "loans.csv").write_text("age")
    assert read_lines(spark, str(directory / "loans.csv")).collect() == [
        ("loans.csv", 1, "age")
    ]


@pytest.mark.parametrize("levels", [3, 70])
def test_encoding_uses_fitted_columns_for_known_unseen_and_null_levels(spark, levels):
    def create_cleaned_df(purposes):
        rows = [
            {"age": 30.0, "education": "only", "loan_purpose": purpose}
            for purpose in purposes
        ]
        return clean_values(
            create_local_df(spark, rows, TABLE_SCHEMAS["loan_applications"])
        )

    level_names = [f"purpose {i:02}" for i in range(levels)]
    spec = FeatureSpec.from_table(fit_specification(create_cleaned_df(level_names)))
    encoded = spec.encode(create_cleaned_df([*level_names, "new", None])).collect()
    indicators = np.eye(levels + 2, levels)[:, 1:]
    assert spec.names[12:] == [f"loan_purpose_{name}" for name in level_names[1:]]
    assert [row.n_unseen for row in encoded] == [0] * levels + [1, 0]
    assert {tuple(row.features[:2]) for row in encoded} == {(0.0, None)}
    scaled = (indicators - 1 / levels) / indicators[:levels].std(axis=0)
    np.testing.assert_allclose([row.features[12:] for row in encoded], scaled)


@pytest.mark.parametrize(
    "counts",
    [
        {0: 1},
        {0: 1, 1: 1},
        {0: 7, 1: 3},
        {0: 12476, 1: 2267},
        {0: 10**15, 1: 10**14 + 1},
    ],
)
def test_train_counts_are_exact_and_proportional(counts):
    total = sum(counts.values())
    train_counts = splitting.allocate_train_counts(counts, Fraction(1, 5))
    assert sum(train_counts.values()) == total - (total + 4) // 5
    assert all(
        abs(train_counts[label] - Fraction(sum(train_counts.values()) * n, total)) < 1
        for label, n in counts.items()
    )


@pytest.mark.parametrize("bucket_bits", [1, 8])
def test_stratified_split_matches_full_sort_reference(
    spark, as_if_huge, monkeypatch, bucket_bits
):
    monkeypatch.setattr(splitting, "_BUCKET_BITS", bucket_bits)
    df = spark.range(5003, numPartitions=5).selectExpr(
        "id", "int(id % 9 = 0) AS defaulted"
    )
    split_df = splitting.stratified_split(df, ["id"])
    rank_expr = "row_number() OVER (PARTITION BY defaulted ORDER BY xxhash64(42, id))"
    expected_df = df.selectExpr(
        "*",
        f"if({rank_expr} <= if(defaulted = 1, 445, 3557), 'train', 'test') AS split",
    )
    assert_same_rows(rows_of(split_df), rows_of(expected_df))
    assert 0.17 < split_df.where("id < 2500 AND split = 'test'").count() / 2500 < 0.23


def test_single_row_is_assigned_to_test_split(spark):
    assert (
        splitting.stratified_split(
            spark.range(1).selectExpr("id", "1 AS defaulted"), ["id"]
        )
        .first()
        .split
        == "test"
    )


def test_split_job_covers_exactly_the_cleaned_labelled_loans(spark, odd_dir):
    labelled = [
        row
        for row in run_reference_sql("clean_applications", odd_dir)
        if row["defaulted"] in (0, 1)
    ]
    split_rows = applications.stratified_split(spark, odd_dir).collect()
    assert sorted(row.row_no for row in split_rows) == sorted(
        row["row_no"] for row in labelled
    )
    train_counts = splitting.allocate_train_counts(
        Counter(row["defaulted"] for row in labelled), Fraction(1, 5)
    )
    assert (
        Counter(row.defaulted for row in split_rows if row.split == "train")
        == train_counts
    )


def test_exports_round_trip_across_multiple_files(spark, tmp_path):
    values = np.random.default_rng(3).normal(size=(400, 2)) * [1e-300, 1e300]
    rows = [
        (
            row_no,
            "test" if row_no % 5 else "train",
            [None, None] if row_no % 11 == 0 else features,
            row_no % 3,
        )
        for row_no, features in enumerate(values.tolist())
    ]
    df = create_local_df(
        spark,
        rows,
        "row_no bigint, split string, features array<double>, defaulted int",
    )
    feature_names = ['purpose_debt, "mixed"', "purpose_a.b"]
    small_partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with session_settings(spark, small_partition_settings):
        write_exports(df.repartition(3), feature_names, ["row_no"], str(tmp_path))
        loaded_df, loaded_names = read_exports(spark, str(tmp_path))
        loaded_rows = (
            loaded_df.orderBy("split", "row_position")
            .select("split", "features", "defaulted")
            .collect()
        )
    assert loaded_names == feature_names
    assert loaded_rows == [row[1:] for row in sorted(rows, key=lambda row: row[1])]


def test_read_exports_rejects_mismatched_row_counts(spark, tmp_path):
    file_contents = {
        "X_train": "a\n1\n2\n",
        "y_train": "default\n1\n",
        "X_test": "a\n3\n",
        "y_test": "default\n0\n",
    }
    for name, content in file_contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    with pytest.raises(ValueError, match="feature rows but"):
        read_exports(spark, str(tmp_path))
