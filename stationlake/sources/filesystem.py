"""Lightweight metadata operations on the file system resolved from a path."""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def find_hidden_paths(spark: SparkSession, pattern: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_directory)`` for each path under ``pattern`` that Spark's readers skip.

    Spark skips names that start with a dot, or that start with an underscore and contain no ``=``.
    Globs are evaluated in the JVM one level at a time, so non-matching names never reach Python.
    """
    filesystem, _ = _resolve_hadoop_path(spark, pattern)

    def glob_status(path_glob: str) -> list:
        return (
            filesystem.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path_glob)) or []
        )

    while len(glob_status(pattern)):
        for status in glob_status(f"{pattern}/[_.]*"):
            name = status.getPath().getName()
            path = status.getPath().toString()
            if name.startswith(".") or "=" not in name:
                yield path, status.isDirectory()
            else:
                yield from find_hidden_paths(spark, escape_glob(path))
        pattern += "/[^_.]*"


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path).close()


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller created during this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def validate_no_overlap(spark: SparkSession, output: str, source: str) -> None:
    """Raise ``ValueError`` if replacing ``output`` would destroy ``source``."""
    if f"{qualify_path(spark, source)}/".startswith(f"{qualify_path(spark, output)}/"):
        raise ValueError(f"Writing to {output} would destroy {source}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def resolve_executor_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
