"""Path and directory helpers for any Hadoop file system available to the session."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def glob_statuses(spark: SparkSession, pattern: str) -> list[JavaObject]:
    """Return the Hadoop `FileStatus` of each glob match, including hidden and empty files."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return list(file_system.globStatus(hadoop_path) or [])


def resolve_physical_uri(spark: SparkSession, path: str) -> str:
    """Return an existing file's physical URI, resolving symlinks and mount tables (e.g. ViewFs)."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.resolvePath(hadoop_path).toUri().toASCIIString()
