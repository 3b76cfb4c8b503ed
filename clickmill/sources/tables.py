"""Readers for the stored tables, as batch or as stream, always with a schema.

A table lives at ``<warehouse>/<name>.parquet``; that path may be one file
or a folder of part files. Streaming reads need a folder or a glob, so a
single-file table is streamed through a glob that matches exactly that file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickmill.schemas import TABLE_SCHEMAS


def table_path(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, f"{name}.parquet")


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(warehouse, name))


def filesystem(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    hadoop_path, fs = filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one parquet data file."""
    hadoop_path, fs = filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def create_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Create an empty table with the schema of ``name`` at ``path`` unless one exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(path)
    return read_path(spark, path, name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Batch read of a table stored at ``path`` with the schema of ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession,
    warehouse: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a stored table: every file is read once, in arrival order."""
    path = table_path(warehouse, name)
    return stream_path(spark, path, name, max_files_per_trigger)


def stream_path(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of parquet files at ``path`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hadoop_path, fs = filesystem(spark, path)
    if not any(c in path for c in "*?[{") and fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        # The file source needs a folder or a glob. A one-character class on
        # the last character makes a glob that matches exactly this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)
