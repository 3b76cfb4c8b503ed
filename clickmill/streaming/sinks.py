"""Replay-safe sinks for streaming results that are replaced on every micro-batch.

A complete-mode aggregate (or a merged feed) is written by ``foreachBatch``
into one of a few slots, which are used in turn, also after a restart. The
number of folders therefore stays the same however long a query runs. A slot
counts once it has the marker of its batch, which is written last, so readers
always see one whole result; a retried batch writes the same slot again.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.markers import add_marker, names_in

#: Results that are kept: the latest, and older ones for readers that are still at them.
SLOTS = 5

_BATCH = re.compile(r"^_batch=(\d+)$")


def epoch_path(root: str, batch_id: int) -> str:
    """The slot that holds the result of ``batch_id``."""
    return os.path.join(root, f"slot={batch_id % SLOTS}")


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose result under ``root`` is complete, ascending."""
    marks = (_BATCH.match(name) for slot in range(SLOTS) for name in names_in(spark, epoch_path(root, slot)))
    return sorted(int(mark[1]) for mark in marks if mark)


def latest_epoch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    epochs = [e for e in committed_epochs(spark, root) if before is None or e < before]
    return epochs[-1] if epochs else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete result under ``root``; empty with ``schema`` if none yet."""
    epoch = latest_epoch(spark, root)
    if epoch is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_path(root, epoch))


def write_epoch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's whole result to its slot, in place of an older one (idempotent on retry)."""
    path = epoch_path(root, batch_id)
    batch.write.mode("overwrite").parquet(path)  # takes away the old marker first
    add_marker(batch.sparkSession, path, f"_batch={batch_id}")


def snapshot_writer(root: str):
    """A ``foreachBatch`` function that stores each batch's complete result.

    The result keeps Spark's partitions, so the state behind it is updated by
    as many tasks.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, root, batch_id)

    return write
