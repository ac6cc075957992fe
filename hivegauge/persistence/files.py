"""Small-file I/O and directory listing on any Hadoop file system available to the Spark session."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, suitable for recording for later runs."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def iter_glob_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Like ``glob_paths``, but yield paths in descending order, fetched lazily from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, in ascending order."""
    return sorted(iter_glob_descending(spark, folder, pattern))


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, list[str], int]]:
    """Recursively yield (URI, relative path parts, size) for each file, including hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def visit(status, path_parts: list[str]) -> Iterator[tuple[str, list[str], int]]:
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                yield from visit(child, [*path_parts, child.getPath().getName()])
        else:
            yield status.getPath().toUri().toString(), path_parts, status.getLen()

    return visit(fs.getFileStatus(hadoop_path), [])


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory to a path that does not exist yet."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` and delete only that directory on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
