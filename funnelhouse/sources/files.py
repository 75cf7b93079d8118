"""Path and listing helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with `prefix`, or [] if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI, which resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list all files under a folder as sorted relative paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)

    def walk(directory: JavaObject, prefix: str) -> Iterator[str]:
        for entry in file_system.listStatus(directory):
            name = prefix + entry.getPath().getName()
            yield from (
                walk(entry.getPath(), f"{name}/") if entry.isDirectory() else [name]
            )

    return sorted(walk(hadoop_path, ""))
