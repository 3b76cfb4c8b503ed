"""Uploaded JSON-lines files as a table of lines.

Each file is read whole (mobile uploads are small) and split into numbered
lines, so ``line_no`` is exact. The same reader works as a stream: Spark's
file source remembers the files it has processed in its checkpoint, so a
restart reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _to_lines(files: DataFrame, relative_to: str | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    if relative_to:
        # File paths come back as URIs (``file:/...``, ``s3a://bucket/...``);
        # the part after the ``relative_to`` folder is kept.
        prefix = relative_to.rstrip("/") + "/"
        at = F.locate(prefix, path)
        path = F.when(at > 0, path.substr(at + F.lit(len(prefix)), F.length(path))).otherwise(path)
    parts = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line; it does not start an empty one.
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select(
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.posexplode(parts).alias("pos", "line"),
    )
    return exploded.select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "modified_at"
    )


def read_landed_files(spark: SparkSession, landing_dir: str, relative_to: str | None = None) -> DataFrame:
    """Batch read of every ``.jsonl`` file under ``landing_dir`` as lines."""
    files = (
        spark.read.format("text").option("wholetext", "true")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
        .load(landing_dir)
    )
    return _to_lines(files.select("value", "_metadata"), relative_to)


def stream_landed_files(
    spark: SparkSession, landing_dir: str, relative_to: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of ``.jsonl`` files as they land under ``landing_dir``."""
    reader = (
        spark.readStream.format("text").option("wholetext", "true")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir)
    return _to_lines(files.select("value", "_metadata"), relative_to)
