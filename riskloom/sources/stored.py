"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new directory and is then committed to a versioned manifest that lists the table's data
directories. A job that fails before the commit leaves the table unchanged. Superseded directories are not deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.frames import latest_per_key
from riskloom.operators.skew import fits_broadcast
from riskloom.session import cached, resolve_output_dir
from riskloom.sources.files import VersionedDocument

PARTS_PER_MERGE = 8

# With up to this many keys, predicate pushdown lets Parquet skip the non-matching row groups of a sorted table.
_MAX_PUSHDOWN_KEYS = 10

# A single DataFrame, or several with the same schema that are written sequentially.
Rows = DataFrame | Iterable[DataFrame]


class StoredTable:
    """A versioned Parquet table at `path`. Each write method returns the rows it wrote."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifest = VersionedDocument(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._manifest.version()

    def properties(self) -> dict:
        """Return the current table properties, or an empty dict if the table does not exist yet."""
        return (self._manifest.read() or {}).get("properties", {})

    def folders(self) -> list[str]:
        """Return the active data directories. Any other `rows-*` directory is superseded or uncommitted."""
        return [
            f"{self.path}/{part['folder']}"
            for part in (self._manifest.read() or {}).get("parts", [])
        ]

    def read(
        self,
        version: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given table version, or the latest by default.

        `narrow` filters rows by key. It runs on each directory first, so only the selected keys are deduplicated.
        """
        manifest = self._manifest.read(version)
        if manifest is None:
            raise FileNotFoundError(f"No table has been completed at {self.path}.")
        return self._read_parts(manifest["parts"], manifest, narrow)

    def replace(
        self,
        data: Rows,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with `data`."""
        data_dir, schema_json = self._write(data, partition_by)
        manifest = {
            "parts": [{"folder": data_dir}],
            "properties": properties or {},
            "schema": schema_json,
        }
        self._manifest.replace(manifest)
        return self._read_parts(manifest["parts"], manifest)

    def append(self, data: Rows) -> DataFrame:
        """Append a batch of rows, creating the table if it does not exist."""
        return self._add(data, {})

    def append_new(self, df: DataFrame, key: str) -> DataFrame:
        """Idempotently append the rows whose `key` is not yet in the table. `key` must be unique and non-null.

        Data files are sorted by `key` so that lookups can skip most of the table.
        """
        with cached(df):
            return self._add(
                self.without_stored(df, key) if self.version() else df,
                {"sort_by": [key]},
            )

    def without_stored(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not in the table. Avoids a shuffle if its keys can be broadcast."""
        keys_df = df.select(key)
        existing_df = self.read().select(key)
        key_count, min_key, max_key = keys_df.select(
            F.count(key), F.min(key), F.max(key)
        ).first()
        existing_df = existing_df.where(
            F.col(key).between(F.lit(min_key), F.lit(max_key))
        )
        if key_count <= _MAX_PUSHDOWN_KEYS:
            existing_df = existing_df.where(
                F.col(key).isin([F.lit(row[key]) for row in keys_df.collect()])
            )
        if fits_broadcast(keys_df):
            existing_df = F.broadcast(
                existing_df.join(F.broadcast(keys_df), key, "left_semi")
            )
        return df.join(existing_df, key, "left_anti").select(*df.columns)

    def upsert(
        self,
        data: Rows,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Idempotently upsert a batch, which must be unique on `keys`.

        Reads return one row per key: the one with the greatest `newest_by` values, with ties going to the latest write.
        """
        return self._add(
            data,
            {
                "keys": list(keys),
                "newest_by": list(newest_by),
                "partition_by": list(partition_by),
            },
        )

    def _add(self, data: Rows, write_options: Mapping) -> DataFrame:
        """Commit a batch incrementally, compacting whenever `PARTS_PER_MERGE` directories have the same batch count.

        This tiered compaction limits the directories a read opens and keeps write amplification logarithmic.
        """
        version = self.version()
        layout = write_options.get("partition_by", ()), write_options.get("sort_by", ())
        data_dir, schema_json = self._write(data, *layout)
        manifest = {
            "parts": [],
            **(self._manifest.read(version) or {}),
            **write_options,
            "schema": schema_json,
        }
        parts = [*manifest["parts"], {"folder": data_dir, "batches": 1}]
        batch_count = 1
        while [part.get("batches") for part in parts[-PARTS_PER_MERGE:]] == [
            batch_count
        ] * PARTS_PER_MERGE:
            compacted_dir, _ = self._write(
                self._read_parts(parts[-PARTS_PER_MERGE:], manifest), *layout
            )
            batch_count *= PARTS_PER_MERGE
            parts[-PARTS_PER_MERGE:] = [
                {"folder": compacted_dir, "batches": batch_count}
            ]
        self._manifest.replace({**manifest, "parts": parts}, based_on=version)
        return self._read_parts([{"folder": data_dir}], manifest)

    def _write(
        self, data: Rows, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
    ) -> tuple[str, str]:
        data_dir = f"rows-{uuid.uuid4().hex[:12]}"
        schema_json = None
        for df in [data] if isinstance(data, DataFrame) else data:
            if sort_by:
                df = df.sortWithinPartitions(*sort_by)
            df.write.parquet(
                f"{self.path}/{data_dir}",
                mode="append",
                partitionBy=list(partition_by) or None,
            )
            schema_json = df.schema.json()
        if schema_json is None:
            raise ValueError("A write needs at least one frame.")
        return data_dir, schema_json

    def _read_parts(
        self,
        parts: Sequence[Mapping],
        manifest: Mapping,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest["schema"])).toNullable()
        reader = self.spark.read.schema(schema)
        part_dfs = [
            reader.parquet(f"{self.path}/{part['folder']}").to(schema) for part in parts
        ]
        part_dfs = [*map(narrow, part_dfs)] if narrow else part_dfs
        if len(part_dfs) == 1 or "keys" not in manifest:
            return reduce(DataFrame.union, part_dfs)
        return _get_latest_rows(part_dfs, manifest["keys"], manifest["newest_by"])


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    """Return the table `name` in a job's output directory."""
    return StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/{name}")


def _get_latest_rows(
    parts: Sequence[DataFrame], keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key.

    If the updated keys can be broadcast, unchanged rows of the first (largest) part are not shuffled.
    """
    base_df, *update_dfs = (
        part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)
    )
    updates_df = reduce(DataFrame.union, update_dfs)
    order_by = [*newest_by, "_part"]
    # Matching on a hash is safe: a collision only sends an unchanged row through deduplication.
    key_hashes_df = updates_df.select(F.xxhash64(*keys).alias("_touched"))
    if not fits_broadcast(key_hashes_df):
        return latest_per_key(base_df.union(updates_df), keys, order_by).drop("_part")
    is_updated = F.xxhash64(*keys) == F.col("_touched")
    matched_df, unchanged_df = (
        base_df.join(F.broadcast(key_hashes_df), is_updated, how)
        for how in ("left_semi", "left_anti")
    )
    return unchanged_df.union(
        latest_per_key(matched_df.union(updates_df), keys, order_by)
    ).drop("_part")
