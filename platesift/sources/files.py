"""File utilities for any Hadoop-compatible file system.

Like Structured Streaming checkpoints, publishing relies on atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    names = (child.rpartition("/")[2] for child in joined_paths.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each file Spark reads for a path or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    file_stats = []
    pending = list(fs.globStatus(hadoop_path) or ())
    while pending:
        status = pending.pop()
        path = status.getPath()
        if is_hidden(path_str := path.toString()):
            continue
        if status.isDirectory():
            pending += fs.listStatus(path)
        else:
            file_stats.append((path_str, status.getLen(), status.getModificationTime()))
    return sorted(file_stats)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers silently skip this file or directory."""
    name = path.rstrip("/").rpartition("/")[2]
    has_hidden_prefix = name.startswith(".") or (
        name.startswith("_") and "=" not in name
    )
    return (has_hidden_prefix and name not in (".", "..")) or name.endswith(
        "._COPYING_"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file, unless it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file, unless it already exists."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    publish(spark, path, write)


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Atomically create a file or directory at ``path``, unless it already exists.

    ``write`` is called with a new hidden staging path in the same parent directory. It is skipped
    if ``path`` exists, which makes every publishing step idempotent.
    """
    if exists(spark, path):
        return
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = (
        f"{hadoop_path.getParent().toString() or '.'}/_staging-{uuid.uuid4().hex}"
    )
    try:
        write(staging_path)
        move(spark, staging_path, path)
    except Exception:
        fs.delete(_get_fs_and_path(spark, staging_path)[1], True)
        raise


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, class_name)
