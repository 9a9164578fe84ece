"""Hadoop FileSystem helpers that work on any storage Spark can write to."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def name_of(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def get_parent_path(path: str) -> str:
    """Return the parent directory of a path."""
    return path.rpartition("/")[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, qualified paths matching a glob, fetched from the JVM in one call."""
    file_system, hadoop_path = _resolve(spark, pattern)
    paths = _get_java_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    joined = _get_java_class(spark, "commons.lang3.ArrayUtils").toString(paths)[1:-1]
    return sorted(re.split(r",(?=[\w+.-]+:/)", joined)) if joined else []


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the entries in `folder`, which may be a glob, excluding those hidden from Spark."""
    return glob_paths(spark, f"{folder}/[!_.]*")


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a directory and its subdirectories."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a file or directory staged by this library to its final path, which must be new."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve(spark, draft)[1], hadoop_path) and not exists(
        spark, path
    ):
        raise OSError(f"Cannot rename {draft} to {path}.")


def copy(spark: SparkSession, source: str, path: str) -> None:
    """Atomically copy a file to a new path."""
    temp_path = _make_temp_path(path)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_args = (*_resolve(spark, source), *_resolve(spark, temp_path))
    _get_java_class(spark, "hadoop.fs.FileUtil").copy(*copy_args, False, hadoop_conf)
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file to a new path."""
    file_system, hadoop_path = _resolve(spark, temp_path := _make_temp_path(path))
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def _make_temp_path(path: str) -> str:
    return f"{get_parent_path(path)}/.{uuid.uuid4().hex}.draft"


class ManagedFolder:
    """A directory created by this process. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self.path = path

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
