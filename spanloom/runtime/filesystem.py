"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote, urlencode

import pyarrow as pa
import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    relative_path: str
    size_bytes: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def count_numbered(spark: SparkSession, path_fn: Callable[[int], str]) -> int:
    """Count paths numbered consecutively from 1, with ~2 log n existence checks and no listing."""

    def is_missing(number: int) -> bool:
        return not exists(spark, path_fn(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def modified_at(spark: SparkSession, path: str) -> float | None:
    """Return a file's modification time in epoch seconds, or None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    return filesystem.getFileStatus(hadoop_path).getModificationTime() / 1000


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert an existing path to an Arrow URI, resolving viewfs mounts and mapping s3a to s3."""
    if path.startswith("viewfs:"):
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        path = filesystem.resolvePath(hadoop_path).toString()
    uri = quote(path, safe="/:@")
    if not uri.startswith("s3a://"):
        return uri
    conf = spark._jsc.hadoopConfiguration()
    bucket = path.split("/")[2]
    endpoint = conf.get(f"fs.s3a.bucket.{bucket}.endpoint") or conf.get(
        "fs.s3a.endpoint"
    )
    if endpoint:
        scheme, _, host = endpoint.rpartition("://")
        uri += f"?{urlencode({'scheme': scheme or 'https', 'endpoint_override': host})}"
    return uri.replace("s3a", "s3", 1)


def arrow_uri_if_accessible(spark: SparkSession, folder: str) -> str | None:
    """Return an existing folder's Arrow URI for Python tasks, or None if Arrow cannot open it."""
    uri = arrow_uri(spark, qualify_path(spark, folder))
    try:
        arrow_fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        return (
            uri
            if arrow_fs.get_file_info(path).type == pyarrow.fs.FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def walk(spark: SparkSession, folder: str) -> Iterator[StoredFile]:
    """Recursively list a folder's files, including the empty and hidden ones that Spark skips."""
    filesystem, root = _resolve_hadoop_path(spark, folder)
    pending = [("", root)] if filesystem.isDirectory(root) else []
    while pending:
        prefix, parent = pending.pop()
        for status in filesystem.listStatus(parent):
            relative_path = prefix + status.getPath().getName()
            if status.isDirectory():
                pending.append((f"{relative_path}/", status.getPath()))
            else:
                yield StoredFile(
                    relative_path, status.getLen(), status.getModificationTime()
                )


def copy(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file or folder to a new path on any file system and return the target URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, target)
    delete_source = False
    conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source),
        filesystem,
        hadoop_path,
        delete_source,
        conf,
    )
    return filesystem.makeQualified(hadoop_path).toString()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if absent, and return whether this call created it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path.getParent())
    folder = filesystem.resolvePath(hadoop_path.getParent()).toString()
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{hadoop_path.getName()}"
    )
    # Hadoop's local file system uses a non-atomic check-then-create, so concurrent calls can race.
    if folder.startswith("file:"):
        return spark._jvm.java.io.File(hadoop_path.toUri().getPath()).createNewFile()
    try:
        builder = filesystem.createFile(hadoop_path).overwrite(False)
        builder.opt("fs.option.create.conditional.overwrite", "true").build().close()
    except Py4JJavaError:
        if filesystem.exists(hadoop_path):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file, stripping any byte-order mark."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


class OwnedFolder:
    """A folder created by this run. A run may only delete folders that it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._filesystem.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._hadoop_path)
