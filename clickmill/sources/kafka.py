"""The event topic as a Spark source and sink.

Reading uses Spark's Kafka source, which needs the ``spark-sql-kafka``
package on the classpath; the same jobs also run on a folder of parquet
topic records (``src_partition, src_offset, published_at, value``), which is
how they are tested.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.staging import encode_events
from clickmill.schemas import EVENTS_TOPIC


def read_event_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = EVENTS_TOPIC,
    starting_offsets: str | dict = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Topic records as a stream with the stored-record columns.

    ``starting_offsets`` is ``earliest``, ``latest`` or a per-partition map
    (see :func:`starting_offsets_json`). Once a query has a checkpoint, its
    saved offsets take precedence, so a restart resumes where it stopped.
    ``min_partitions`` splits topic partitions into more Spark tasks, so
    decoding uses more cores than the topic has partitions. Offsets that the
    broker no longer holds fail the query, unless ``fail_on_data_loss`` is
    off: then it goes on without them.
    """
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps(starting_offsets)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return as_records(reader.load())


def as_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows as (src_partition, src_offset, published_at, value)."""
    return kafka_rows.select(
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("long").alias("src_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def starting_offsets_json(positions: DataFrame, topic: str = EVENTS_TOPIC) -> dict:
    """Kafka ``startingOffsets`` for a group's positions (one row per partition).

    The positions table has one row per topic partition, so collecting it is
    bounded by the topic's partition count.
    """
    rows = positions.select("src_partition", "position").collect()
    return {topic: {str(r.src_partition): int(r.position) for r in rows if r.position is not None}}


def wire_messages(raw: DataFrame) -> DataFrame:
    """Stored events as unkeyed wire messages: ``msg_key`` (always NULL) and ``value``."""
    return encode_events(raw).select(
        F.lit(None).cast("string").alias("msg_key"), F.col("wire").alias("value")
    )


def publish_events(
    raw: DataFrame,
    topic: str = EVENTS_TOPIC,
    bootstrap_servers: str | None = None,
    sink_path: str | None = None,
) -> DataFrame:
    """Publish one unkeyed JSON message per stored event and return the messages.

    With ``bootstrap_servers`` the messages go to the topic with
    ``acks=all`` (every in-sync replica acknowledges); Spark's Kafka writer
    flushes its producer before each task finishes, so the job only succeeds
    once every message is acknowledged. Without a broker the messages are
    written to ``sink_path`` as a parquet file sink with the same columns.
    """
    messages = wire_messages(raw)
    if bootstrap_servers:
        (
            messages.select(F.col("msg_key").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
        return messages
    if not sink_path:
        raise ValueError("either bootstrap_servers or sink_path is required")
    messages.write.mode("overwrite").parquet(sink_path)
    return raw.sparkSession.read.schema(messages.schema).parquet(sink_path)
