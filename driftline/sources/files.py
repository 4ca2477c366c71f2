"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def create_marker(spark: SparkSession, location: str) -> None:
    """Atomically create a marker file. It contains one byte because streaming file sources skip empty files."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.getParent().toString()}/_{path.getName()}"
    )
    stream = file_system.create(temp_path, False)
    stream.write(ord("\n"))
    stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {location}.")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
