"""Test that stored outputs are replaced atomically and existing files are never deleted."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from riskloom.operators.frames import create_local_df
from riskloom.session import new_temp_path, get_shared_dir
from riskloom.settings import BROADCAST_THRESHOLD_BYTES
from riskloom.sources import stored
from riskloom.sources.files import VersionedDocument
from riskloom.sources.stored import StoredTable
from tests.support import session_settings


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_preserves_previous_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.replace(spark.range(5, 7), properties={"source": "second"})
    assert (
        collect_sorted_ids(table.read()),
        collect_sorted_ids(table.read(version=1)),
    ) == ([5, 6], [0, 1, 2])
    assert table.properties() == {"source": "second"}
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace([spark.range(9), spark.range(1).selectExpr("id div 0 AS id")])
    assert collect_sorted_ids(table.read()) == [0, 1, 2]


def test_appended_batches_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path))
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert collect_sorted_ids(table.read()) == list(range(5))
    assert [
        collect_sorted_ids(spark.read.parquet(directory))
        for directory in table.folders()
    ] == [[0, 1, 2, 3], [4]]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
@pytest.mark.parametrize(
    ("newest_by", "expected"), [(["day"], "newest"), ([], "stored last")]
)
def test_upsert_keeps_one_row_per_key(
    spark, tmp_path, monkeypatch, newest_by, expected, broadcast_bytes
):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path))
    for batch in (
        [(None, 2, "first"), (2, 1, "untouched")],
        [(None, 3, "newest")],
        [(None, 1, "stored last")],
    ):
        table.upsert(
            create_local_df(spark, batch, "id int, day int, note string"),
            ["id"],
            newest_by,
        )
    with session_settings(spark, {BROADCAST_THRESHOLD_BYTES.key: broadcast_bytes}):
        assert table.read().orderBy("id").select("id", "note").collect() == [
            (None, expected),
            (2, "untouched"),
        ]


def test_write_based_on_stale_version_is_rejected(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    for version in range(1, 7):
        document.replace({"number": version})
        assert document.version() == version
    with pytest.raises(FileExistsError):
        document.replace({"number": 0}, based_on=5)
    assert document.read() == {"number": 6}


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
