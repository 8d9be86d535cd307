"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import hashlib
import posixpath

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory. The path must exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` contains a commit marker."""
    return exists(spark, posixpath.join(path, COMMIT_MARKER))


def glob_paths(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Return the paths matching a glob pattern, keyed by basename."""
    fs, hadoop_path = resolve_path(spark, pattern)
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return {posixpath.basename(path): path for path in paths}


def list_committed_children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path`` that contain a commit marker."""
    fs, pattern = resolve_path(spark, posixpath.join(path, "*", COMMIT_MARKER))
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the URI, modification time, size and file count of ``paths`` to detect changed inputs."""
    metadata = []
    for path in paths:
        fs, hadoop_path = resolve_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        metadata += [status.getPath().toString(), status.getModificationTime()]
        metadata += [summary.getLength(), summary.getFileCount()]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
