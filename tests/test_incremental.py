"""Test that streaming and upsert results are unaffected by batching, redelivery and restarts."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.queries import all_queries
from riskloom.schema import NUMERIC_COLUMNS
from riskloom.settings import BROADCAST_THRESHOLD_BYTES
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import stream_table
from riskloom.streaming import job as streaming_job
from riskloom.streaming.applications import track_scaler_statistics
from riskloom.streaming.dataset_files import load_dataset_files
from tests.loans import generate_csv_lines
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    session_settings,
    write_tables,
)

# Maps each streaming job to its source table and the last table it writes in each micro-batch.
STREAMING_JOBS = {
    "stream_load_dataset_files": ("dataset_lines", "loans"),
    "stream_clean_applications": ("incoming_applications", "applications"),
    "stream_score_applications": ("incoming_applications", "scores"),
    "stream_scaler_statistics": ("incoming_applications", "scaler"),
    "stream_unseen_levels": ("incoming_applications", "unseen_levels"),
    "stream_daily_confusion": ("run_scores", "daily_confusion"),
    "stream_running_auc": ("run_scores", "running_auc"),
    "stream_latest_metric_values": ("run_metrics", "metric_values"),
    "stream_loss_monitor": ("boost_losses", "loss_states"),
}


def fail_after_next_write(patch, path):
    """Let the next write to the table at `path` succeed, then raise before the stream commits the batch."""
    for method in "replace", "append", "append_new", "upsert":

        def write_then_fail(table, *args, write=getattr(StoredTable, method), **kwargs):
            result = write(table, *args, **kwargs)
            if table.path == path:
                raise InterruptedError("stopped after the write")
            return result

        patch.setattr(StoredTable, method, write_then_fail)


def split_into_two_batches(rows):
    """Alternate rows between two batches. CSV lines alternate by file, since files arrive whole."""
    batch_keys = [row.get("file_name", index) for index, row in enumerate(rows)]
    first_keys = set(list(dict.fromkeys(batch_keys))[1::2])
    return (
        [row for row, key in zip(rows, batch_keys) if (key in first_keys) == is_first]
        for is_first in (True, False)
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    (source, target), tables, job, output_dir = (
        STREAMING_JOBS[name],
        generate_edge_case_tables(),
        all_queries()[name],
        f"{tmp_path}/output",
    )
    first_batch, second_batch = split_into_two_batches(tables[source])
    data_dir = write_tables(tmp_path, tables | {source: first_batch})
    table = StoredTable(spark, f"{output_dir}/{target}")
    job(spark, data_dir, output_dir)
    add_rows(data_dir, source, second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after the write"
    ):
        fail_after_next_write(patch, table.path)
        job(spark, data_dir, output_dir)
    assert table.version() == 2
    resumed_rows = rows_of(job(spark, data_dir, output_dir))
    assert table.version() == 3
    expected_rows = (
        rows_of(job(spark, odd_dir))
        if name == "stream_running_auc"
        else run_reference_sql(name, odd_dir)
    )
    assert_same_rows(resumed_rows, expected_rows)


def test_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    message, other_message = generate_edge_case_tables()["incoming_applications"][:2]
    add_rows(tmp_path, "incoming_applications", [message] * 5000 + [other_message])
    job = track_scaler_statistics(
        stream_table(spark, str(tmp_path), "incoming_applications"),
        str(tmp_path / "output"),
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert {row.n_values + row.n_missing for row in job.read().collect()} == {2}
    assert query.lastProgress.numInputRows == 5001
    [state] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert state.customMetrics["numDroppedDuplicateRows"] == 0


def test_small_batch_is_deduplicated_against_stored_rows_without_shuffle(
    spark, tmp_path, capsys
):
    table = StoredTable(spark, str(tmp_path))
    for start in 0, 500:
        table.append_new(spark.range(start, start + 1000), "id")
    assert table.read().count() == 1500
    table.without_stored(spark.range(7, 8), "id").explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*EqualTo\(id,7\)", plan) and not re.search(
        r"\bExchange", plan
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_BYTES.key: "0"}):
        assert table.without_stored(spark.range(1400, 1600), "id").count() == 100


def test_rollup_prunes_buckets_unaffected_by_batch(
    spark, tmp_path, monkeypatch, capsys
):
    captured_dfs = []
    original_read_partials = streaming_job.parts_of_touched_keys

    def capture_partials(*args):
        captured_dfs.append(original_read_partials(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(streaming_job, "parts_of_touched_keys", capture_partials)
    for round_no, run_ids in (1, range(100)), (2, [7]):
        add_rows(
            tmp_path,
            "boost_losses",
            [
                {"run_id": str(n), "round_no": round_no, "test_loss": 0.5}
                for n in run_ids
            ],
        )
        states_df = all_queries()["stream_loss_monitor"](
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert dict(states_df.groupBy("n_rounds").count().collect()) == {1: 99, 2: 1}
    captured_dfs[-1].explain("formatted")
    scans = [
        scan
        for scan in capsys.readouterr().out.split("\n\n")
        if re.search("ReadSchema: .*stretch", scan)
    ]
    assert scans and all(
        re.search(r"PartitionFilters: .*bucket#\d+ = \d+", scan) for scan in scans
    )
    assert [row.run_id for row in captured_dfs[-1].collect()] == ["7"]


def test_file_stream_supports_custom_numeric_columns(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "loans.csv").write_text(
        "\n".join(generate_csv_lines(20)).replace("income", "Pay (k.$)")
    )
    numeric_columns = [name.replace("income", "pay_(k.$)") for name in NUMERIC_COLUMNS]
    loans = rows_of(
        load_dataset_files(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/output", numbers=numeric_columns
        ).catch_up()
    )
    assert len(loans) == 21 and all(loan["pay_(k.$)"] > 0 for loan in loans)


def test_csv_ingestion_is_incremental_and_ignores_redeliveries(
    spark, odd_dir, tmp_path
):
    file_contents = {}
    for line in generate_edge_case_tables()["dataset_lines"][:-1]:
        file_contents[line["file_name"]] = (
            file_contents.get(line["file_name"], "") + line["line_text"] + "\n"
        )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch in {"early copy.csv": file_contents["b.csv"]}, file_contents:
        for name, text in batch.items():
            (input_dir / name).write_text(text, encoding="utf-8")
        loans_df = load_dataset_files(
            spark, str(input_dir), str(tmp_path / "output")
        ).catch_up()
    assert_same_rows(
        rows_of(loans_df), run_reference_sql("stream_load_dataset_files", odd_dir)
    )
    assert (
        StoredTable(spark, f"{tmp_path}/output/quarantine/lines")
        .read()
        .where("reason = 'too_long'")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("merge_application_updates", "incoming_applications"),
        ("save_model_metrics", "metric_files"),
        ("run_records", "training_runs"),
    ],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, name, feed
):
    tables = generate_edge_case_tables()
    batch_dirs = [
        write_tables(tmp_path / f"half-{i}", tables | {feed: tables[feed][i::2]})
        for i in (0, 1)
    ]
    for data_dir in batch_dirs[1], batch_dirs[0], batch_dirs[1]:
        result_df = all_queries()[name](spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(rows_of(result_df), run_reference_sql(name, odd_dir))
