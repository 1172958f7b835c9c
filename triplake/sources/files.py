"""File system operations that Spark's readers and writers do not provide."""

import json
import re
from functools import lru_cache
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# An ISO date string, or None for rows without a date.
Day = str | None

# By default, a file stream skips files more than a week older than the newest one it has seen.
STREAM_ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEME_AND_HOST = re.compile(r"([^:/]+:)?(//[^/]+)?")


class Move(NamedTuple):
    source: str
    target: str


def _resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    file_system, path_class = _get_file_system(
        spark, _SCHEME_AND_HOST.match(location)[0]
    )
    return file_system, path_class(location)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, scheme_and_host: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and the `Path` class.

    Cached because the lookup takes many JVM calls and a merge resolves hundreds of paths.
    """
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(f"{scheme_and_host}/").getFileSystem(hadoop_conf), path_class


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    parent, _, name = location.rpartition("/")
    if parent and "=" in name:
        return f"{_qualify_path(spark, parent).rstrip('/')}/{name}"
    return _qualify_path(spark, location)


@lru_cache(maxsize=256)
def _qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path. Cached because the many partitions moved by a change share few parents."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def compute_fingerprint(spark: SparkSession, *locations: str) -> str:
    """Return a file count and size fingerprint that detects new files without an explicit listing."""
    resolved = (_resolve_path(spark, location) for location in locations)
    summaries = [file_system.getContentSummary(path) for file_system, path in resolved]
    file_count = sum(summary.getFileCount() for summary in summaries)
    return (
        f"{file_count} files, {sum(summary.getLength() for summary in summaries)} bytes"
    )


def create_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. If the target exists, the move is treated as already complete."""
    file_system, path = _resolve_path(spark, target)
    if not file_system.exists(path):
        file_system.mkdirs(path.getParent())
        if not file_system.rename(_resolve_path(spark, source)[1], path):
            raise OSError(f"could not move {source} to {target}")


def try_move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder into an existing parent. Return False if the rename is not possible."""
    (src_fs, src), (dst_fs, dst) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    try:
        return src_fs.getUri().equals(dst_fs.getUri()) and src_fs.rename(src, dst)
    except Py4JJavaError:
        # Even within one file system, renames can fail across mounts or encryption zones.
        return False


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, value: Any) -> None:
    """Atomically create a small JSON file."""
    file_system, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(
            f"could not create {location}; is another writer running?"
        )


def format_partition_name(date_column: str, day: Day) -> str:
    """Return the Hive-style partition folder name for a date."""
    return f"{date_column}={day or _NULL_PARTITION}"


def parse_partition_day(name: str, date_column: str) -> Day:
    """Return the date in a partition name, or None for the null partition or an unrelated name."""
    column, _, value = name.partition("=")
    return value if column == date_column and value != _NULL_PARTITION else None


def list_partition_days(spark: SparkSession, folder: str, date_column: str) -> set[Day]:
    """Return the partition dates in a folder."""
    names = (
        name
        for name in list_folder(spark, folder)
        if name.startswith(f"{date_column}=")
    )
    return {parse_partition_day(name, date_column) for name in names}


def list_leaf_partitions(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the relative paths of the partitions `depth` levels below a folder."""
    names = [name for name in list_folder(spark, folder) if "=" in name]
    if depth == 1:
        return names
    return [
        f"{name}/{leaf}"
        for name in names
        for leaf in list_leaf_partitions(spark, f"{folder}/{name}", depth - 1)
    ]


class ManagedFolder:
    """A new, uniquely named folder. The library never deletes anything outside such folders."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid4().hex
        self.location = f"{parent}/{self.name}"
        self._file_system, self._path = _resolve_path(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove_file(self, name: str) -> None:
        self._file_system.delete(self._path.suffix(f"/{name}"), False)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
