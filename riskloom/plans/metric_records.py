"""Post-training step that upserts metric records into a table holding the latest record per model."""

from pyspark.sql import DataFrame

from riskloom.operators.frames import compact_partitions
from riskloom.session import checkpoint_frame
from riskloom.sources.metric_files import parse_metric_files
from riskloom.sources.stored import StoredTable
from riskloom.tracking.records import RECORD_ORDER, get_latest_records


def load_records(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the metric files once and quarantine invalid files along with their raw text."""
    parsed = parse_metric_files(files)
    parsed = checkpoint_frame(
        parsed.selectExpr("* EXCEPT (body)", "if(is_valid, NULL, body) AS body")
    )
    quarantine = StoredTable(
        files.sparkSession, f"{output_dir}/quarantine/metric_files"
    )
    quarantine.upsert(
        compact_partitions(
            parsed.where("NOT is_valid").select("file_id", "written_at", "body")
        ),
        ["file_id"],
    )
    return parsed.drop("body")


def save_records(files: DataFrame, output_dir: str) -> DataFrame:
    """Upsert valid records into `model_metrics` and return the table. Files can be replayed or arrive out of order."""
    table = StoredTable(files.sparkSession, f"{output_dir}/model_metrics")
    table.upsert(
        get_latest_records(load_records(files, output_dir)),
        ["model_name"],
        newest_by=RECORD_ORDER,
    )
    return table.read()
