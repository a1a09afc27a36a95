"""File and directory operations on any Hadoop file system (HDFS, object store or local)."""

import os
from contextlib import closing, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or Hadoop glob."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the default file system and working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file and its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file unless it exists. Among concurrent callers, exactly one gets ``True``.

    This holds locally and on file systems such as HDFS, where rename is atomic and fails if the target exists.
    """
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _locate(spark, path)
    source = fs.makeQualified(_locate(spark, temp_path)[1])
    target = fs.makeQualified(hadoop_path)
    is_created = False
    with suppress(FileExistsError, Py4JJavaError):
        if target.toUri().getScheme() == "file":
            # Use a hard link, because a local rename would overwrite an existing file.
            os.link(source.toUri().getPath(), target.toUri().getPath())
            is_created = True
        else:
            is_created = fs.rename(source, target)
    fs.delete(source, False)
    if not fs.exists(target):
        raise OSError(f"could not create {path}")
    return is_created


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob, sorted by name."""
    fs, hadoop_path = _locate(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Fetching one joined string from the JVM is much faster than a Py4J call per path.
    return (
        sorted(
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )
        if paths
        else []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within its file system."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created in this application."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


class TemporaryDirectory:
    """A temporary directory that is created under ``parent`` and deleted when the application exits."""

    _PREFIX = "/shelftalk-scratch-"

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}{self._PREFIX}{uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        if self._PREFIX not in parent:
            self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
