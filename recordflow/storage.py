"""Marker file and listing utilities for any Hadoop file system: HDFS, S3A, ABFS, GCS or local."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join ``parts`` onto ``root``, stripping their leading and trailing slashes."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts)])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file without starting a Spark job."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory without overwriting. An interrupted move is safe to retry."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    if not fs.exists(source_path):
        return
    if not fs.exists(target_path):
        cause = None
        try:
            fs.rename(source_path, target_path)
        except Py4JJavaError as error:
            cause = error
        # Ignore a failed rename if a concurrent reader has already completed the same move.
        if fs.exists(source_path):
            raise OSError(f"cannot move {source} to {target}") from cause
    elif fs.isDirectory(source_path):
        for name in iter_glob(spark, source, "*"):
            move(spark, join(source, name), join(target, name))


def iter_glob(spark: SparkSession, root: str, pattern: str) -> Iterator[str]:
    """Yield paths matching a glob pattern, relative to ``root``, in descending order.

    Names are fetched lazily, so taking the last few entries of a long listing is cheap.
    """
    fs, glob_path = get_fs_and_path(spark, join(escape_glob(root), pattern))
    depth = pattern.count("/") + 1
    for status in reversed(fs.globStatus(glob_path) or []):
        yield "/".join(status.getPath().toString().split("/")[-depth:])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
