"""End-to-end CLI tests, from raw CSV files to scoring new loans."""

import json

import numpy as np
import pytest

from riskloom.cli import main
from riskloom.models.persistence import load_model
from riskloom.schema import NUMERIC_COLUMNS
from riskloom.sources.stored import StoredTable
from tests import brute_force
from tests.loans import generate_csv_lines


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("raw")
    for seed in 1, 2:
        (directory / f"loans-{seed}.csv").write_text(
            "\n".join(generate_csv_lines(800, seed))
        )
    return directory


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return run_command


def test_training_on_prepared_sets_matches_training_on_csv_exports(
    run, raw_dir, tmp_path
):
    assert run("preprocess", raw_dir, tmp_path, "--export-csv") == {
        "test": 320,
        "train": 1280,
    }
    prepared_run = run("train", "discriminant", tmp_path, tmp_path / "runs")
    export_run = run("train", "discriminant", tmp_path / "processed", tmp_path / "runs")
    assert (
        prepared_run["roc_auc"] == pytest.approx(export_run["roc_auc"])
        and prepared_run["roc_auc"] > 0.75
    )
    with pytest.raises(ValueError, match="without a feature specification"):
        run("score", export_run["model_path"], raw_dir, tmp_path / "scored")


def test_inferred_numeric_columns_are_used_in_training_and_scoring(
    spark, run, tmp_path
):
    header, *lines = generate_csv_lines(300)
    renamed_header = header.replace("income", "Pay/Year (k.$)").replace(
        "age,", "features,", 1
    )
    (tmp_path / "loans.csv").write_text(
        "\n".join([f"Note,{renamed_header}", *(f"text,{line}" for line in lines)])
    )
    run("preprocess", tmp_path / "loans.csv", tmp_path, "--infer-numbers")
    record = run("train", "discriminant", tmp_path, tmp_path / "runs")
    feature_names = load_model(spark, record["model_path"]).model.feature_names
    assert feature_names[:10] == [
        "features",
        "pay_year_(k.$)",
        *NUMERIC_COLUMNS[2:],
        "has_mortgage",
    ]
    assert (
        run("score", record["model_path"], tmp_path / "loans.csv", tmp_path / "scored")[
            "n_scored"
        ]
        > 280
    )


def test_extra_columns_are_used_in_training_and_scoring(spark, run, tmp_path):
    header, *lines = generate_csv_lines(300)
    lines = [f"Tell.Tale,{header}", *(f"{line[-1] == '1'},{line}" for line in lines)]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    run("preprocess", tmp_path / "loans.csv", tmp_path, "--add-further")
    record = run("train", "logit", tmp_path, tmp_path / "runs")
    run("score", record["model_path"], tmp_path / "loans.csv", tmp_path / "scored")
    scored = StoredTable(spark, f"{tmp_path}/scored/scores").read().toPandas().dropna()
    assert (
        min(record["roc_auc"], brute_force.roc_auc(scored.defaulted, scored.score))
        > 0.99
    )


def test_watch_ingests_existing_files(spark, run, raw_dir, tmp_path):
    run("watch", raw_dir, tmp_path)
    assert StoredTable(spark, f"{tmp_path}/loans").read().count() == 1602


@pytest.mark.parametrize("name", ["log_loss_by_run", "confusion_matrices"])
def test_query_prints_and_saves_results(spark, run, odd_dir, tmp_path, name):
    assert "run_id" in run("query", name, odd_dir, tmp_path)
    assert StoredTable(spark, f"{tmp_path}/results/{name}").read().count() > 0
