"""Hadoop FileSystem operations that PySpark does not expose, for any file system that Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this marker to the output directory once every task of a write has committed.
_SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def absolute(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.makeQualified(path).toString()


def list_children(
    spark: SparkSession, folder: str, skip: tuple[str, ...] = ("_", ".")
) -> list[str]:
    """List the sorted entry names in ``folder``, if it exists, excluding those with a prefix in ``skip``."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(skip))


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a committed Spark write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (absolute(spark, uri).rstrip("/") + "/" for uri in (first, second)), key=len
    )
    return longer.startswith(shorter)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents unless they exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")
