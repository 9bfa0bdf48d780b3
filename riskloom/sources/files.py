"""File system helpers and versioned JSON documents for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession


class Folder:
    """A directory of small text files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path, self._file_system, self._folder = _get_hadoop_objects(
            spark, path
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the entry `name` exists. Checks the directory itself by default."""
        return self._file_system.exists(self._as_path(self._folder, name))

    def read(self, name: str) -> str:
        """Read the file `name` as text."""
        stream = self._file_system.open(self._as_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """Create the file `name`, and the directory if needed. Raises `FileExistsError` rather than overwriting."""
        temp_path = self._as_path(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._as_path(self._folder, name)
        ):
            raise FileExistsError(f"Another writer has created {self.path}/{name}.")

    def add_json_lines(self, name: str, records: Iterable[Mapping]) -> None:
        """Write `records` to a new JSON Lines file, which Spark can read as a table."""
        self.add(name, "".join(json.dumps(record) + "\n" for record in records))


class VersionedDocument:
    """A JSON document stored as immutable versions: `v1.json`, `v2.json` and so on.

    An interrupted write leaves the current version unchanged. Old versions are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the latest version number, or 0 if there is none. Uses binary search to avoid a directory listing."""
        low, high = 0, 1
        while self._folder.exists(f"v{high}.json"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(f"v{mid}.json") else (low, mid)
            )
        return low

    def read(self, version: int | None = None) -> dict | None:
        """Read the given version, or the latest by default. Returns None if nothing has been committed."""
        version = self.version() if version is None else version
        return json.loads(self._folder.read(f"v{version}.json")) if version else None

    def replace(self, content: Mapping, based_on: int | None = None) -> None:
        """Commit `content` as the next version. Fails if `based_on` is given and is no longer the latest version."""
        version = self.version() if based_on is None else based_on
        self._folder.add(f"v{version + 1}.json", json.dumps(content, indent=2))


def create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a unique directory in `parent_dir`. Only the new directory is deleted when the application exits."""
    path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
    _, file_system, hadoop_path = _get_hadoop_objects(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at `path`, or 0 for a directory."""
    _, file_system, hadoop_path = _get_hadoop_objects(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as resolved by the session."""
    return _get_hadoop_objects(spark, path)[2].toString()


def get_dir_uri_path(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded path of the directory `path`, or of its parent if `path` is a file."""
    _, file_system, hadoop_path = _get_hadoop_objects(spark, path)
    dir_path = (
        hadoop_path if file_system.isDirectory(hadoop_path) else hadoop_path.getParent()
    )
    return dir_path.toUri().getRawPath().rstrip("/") + "/"


def _get_hadoop_objects(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `Path` class, file system and qualified path. PySpark has no file system API of its own."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    file_system = path_cls(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return path_cls, file_system, file_system.makeQualified(path_cls(path))
