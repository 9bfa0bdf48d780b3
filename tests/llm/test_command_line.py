"""Test that the CLI runs a corpus job and saves its output."""

from riskloom.llm import inputs
from riskloom.llm.__main__ import main
from riskloom.sources.stored import StoredTable


def test_cli_saves_and_prints_job_output(
    spark, sample_dir, sample_texts, tmp_path, capsys
):
    main(["licence_labels", sample_dir, str(tmp_path)])
    assert "base_labels" in capsys.readouterr().out
    assert StoredTable(
        spark, f"{tmp_path}/results/licence_labels"
    ).read().count() == len(sample_texts)


def test_single_file_is_repartitioned_to_default_parallelism(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "_WORTH_DEALING_OUT", range(1, 1 << 30))
    partition_ids_df = (
        inputs.read_corpus_table(spark, sample_dir, "documents")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism
