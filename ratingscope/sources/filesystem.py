"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any supported storage."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_input_size(df: DataFrame, max_files: int) -> float | None:
    """Return the input size in bytes, infinity above `max_files` files, or None with no files."""
    # Count in the JVM first, as the public method copies every file name to Python one by one.
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return math.inf
    files = [_get_fs_and_path(df.sparkSession, unquote(uri)) for uri in uris]
    return sum(fs.getFileStatus(path).getLen() for fs, path in files) if files else None


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under `folder` that match a glob pattern; empty if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target if it exists."""
    source_fs, source_path = _get_fs_and_path(spark, source)
    target_fs, target_path = _get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        target_fs.getConf(),
    )


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


class CreatedFolders:
    """Track the folders created by this run, which are therefore safe to delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> None:
        """Create and track a folder. Pre-existing folders are not tracked for deletion."""
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._created.add(path)

    def remove_all_but(self, paths_to_keep: Iterable[str]) -> None:
        """Delete all tracked folders except those in `paths_to_keep`."""
        for path in self._created - set(paths_to_keep):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
