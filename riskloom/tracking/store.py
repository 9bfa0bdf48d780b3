"""File-based tracking store for the parameters, metrics, models and records of training runs.

Each run writes its own files, so runs never block each other and no server is needed. The logs are read back
as the tables `training_runs`, `run_metrics`, `boost_losses` and `metric_files`, the inputs to the analyses.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import aliased_columns
from riskloom.models.base import RoundLoss
from riskloom.operators.frames import create_local_df
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.files import Folder, VersionedDocument
from riskloom.sources.stored import StoredTable

_VERSION_BITS = 16


def _now() -> str:
    return datetime.now(UTC).isoformat()


@dataclass(frozen=True)
class Run:
    """Identifying metadata for a newly started run."""

    experiment: str
    model_name: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: str = field(default_factory=_now)


class RunStore:
    """Store for run logs, run artifacts and one current metrics record per model, rooted at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def artifact(self, run_id: str, name: str) -> StoredTable:
        """Return an artifact table of a run, such as 'model' or 'scores'."""
        return StoredTable(self.spark, f"{self.path}/artifacts/{run_id}/{name}")

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return self.artifact(run_id, "model").path

    def record(self, model_name: str) -> VersionedDocument:
        """Return the metrics record of a model's latest finished run."""
        return VersionedDocument(self.spark, f"{self.path}/metric_files/{model_name}")

    def save_record(self, record: Mapping) -> dict:
        """Save `record` as its model's current record and return it with a `written_at` timestamp."""
        timestamped_record = {**record, "written_at": _now()}
        self.record(record["model_name"]).replace(timestamped_record)
        return timestamped_record

    def chosen_model(self) -> VersionedDocument:
        """Return the document that identifies the best model and run."""
        return VersionedDocument(self.spark, f"{self.path}/chosen_model")

    def log(
        self,
        run: Run,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
        losses: Sequence[RoundLoss] = (),
        status: str = "FINISHED",
    ) -> None:
        """Log a run that has ended. Call once per run.

        The `training_runs` row is written last, so a listed run always has all of its metrics.
        """
        now = _now()
        metric_rows = [
            {"metric_name": name, "metric_value": value, "logged_at": now}
            for name, value in metrics.items()
        ]
        self._append("run_metrics", run, metric_rows)
        loss_rows = [
            {
                "round_no": loss.round_no,
                "train_loss": loss.train_loss,
                "test_loss": loss.watched_loss,
            }
            for loss in losses
        ]
        self._append("boost_losses", run, loss_rows)
        param_entries = [
            {
                "param_name": name,
                "param_value": value if isinstance(value, str) else json.dumps(value),
            }
            for name, value in params.items()
        ]
        self._append(
            "training_runs",
            run,
            [
                {
                    **vars(run),
                    "run_status": status,
                    "finished_at": now,
                    "params": param_entries,
                }
            ],
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the four log tables, returning an empty DataFrame if nothing has been logged to it."""
        path = f"{self.path}/{table}"
        if not Folder(self.spark, path).exists():
            return create_local_df(self.spark, [], TABLE_SCHEMAS[table])
        if table != "metric_files":
            return self.spark.read.schema(TABLE_SCHEMAS[table]).json(path)
        # `file_id` packs the model folder's hash above the version bits, so it is stable and increasing per model.
        folder_hash_expr = "xxhash64(element_at(split(_metadata.file_path, '/'), -2))"
        version_expr = "bigint(regexp_extract(_metadata.file_name, '[0-9]+', 0))"
        timestamp_expr = """try_cast(regexp_extract(value, '"written_at": "([^"]*)"') AS timestamp)"""
        columns = aliased_columns(
            file_id=f"shiftleft(shiftrightunsigned({folder_hash_expr}, {_VERSION_BITS + 1}), {_VERSION_BITS}) + {version_expr}",
            written_at=f"coalesce({timestamp_expr}, _metadata.file_modification_time)",
            body="value",
        )
        return self.spark.read.text(
            path, wholetext=True, recursiveFileLookup=True
        ).select(*columns)

    def _append(self, table: str, run: Run, rows: Sequence[Mapping]) -> None:
        if rows:
            folder = Folder(self.spark, f"{self.path}/{table}")
            folder.add_json_lines(
                f"{run.run_id}.json", ({"run_id": run.run_id, **row} for row in rows)
            )
