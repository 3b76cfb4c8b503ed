"""Streaming ingest of topic records and uploaded files.

One streaming query per source judges every record, counts outcomes before
the split, and writes accepted and rejected rows through one parquet file
sink partitioned by ``outcome`` (and ingest date). Both outcomes of a
micro-batch therefore commit together in the sink's log, a retried batch is
never stored twice, and the checkpoint makes a restart read only new input.
No shuffle is involved: every record is handled where it is read.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from clickmill.functions.time import utc_date
from clickmill.operators.files import clean_lines
from clickmill.operators.validation import OK, accepted_event_json, judge, reason_detail
from clickmill.schemas import RAW_EVENTS, RAW_FILE_EVENTS
from clickmill.sources.tables import has_files

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
COUNTS_METRIC = "ingest_counts"


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "once":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _judged_with_counts(df: DataFrame, payload_col: str) -> DataFrame:
    judged = judge(df, payload_col, keep_object=True, with_messages=True)
    return judged.observe(
        COUNTS_METRIC,
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )


def outcome_columns(payload_col: str, position: list[str], received_at: str, stored_at: Column | None = None) -> list:
    """The columns of an ingest store, for accepted and quarantined records alike, over judged rows."""
    accepted = F.col("reason") == OK
    stored_at = F.current_timestamp() if stored_at is None else stored_at
    return [
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
        utc_date(stored_at).alias("ingest_date"),
        F.when(accepted, accepted_event_json(F.col(payload_col))).alias("event_json"),
        stored_at.alias("ingested_at"),
        *position,
        F.col(received_at).alias("received_at"),
        F.when(~accepted, F.col(payload_col)).alias("payload"),
        "reason",
        F.when(~accepted, reason_detail(F.col(payload_col))).alias("detail"),
    ]


def _spread(df: DataFrame, decode_partitions: int | None) -> DataFrame:
    """Spread records over ``decode_partitions`` tasks before decoding.

    For sources with few input splits (a few large files); a Kafka source
    should instead set ``minPartitions`` and leave this unset.
    """
    return df.repartition(decode_partitions) if decode_partitions else df


def start_record_ingest(
    records: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: str | None = "once",
    decode_partitions: int | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of topic records into the outcome-partitioned sink."""
    judged = _judged_with_counts(_spread(records, decode_partitions), "value")
    out = judged.select(*outcome_columns("value", ["src_partition", "src_offset"], "published_at"))
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("outcome", "ingest_date")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start(sink_path)


def start_file_ingest(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: str | None = "once",
    decode_partitions: int | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of uploaded lines; blank lines are skipped, not quarantined."""
    kept = clean_lines(_spread(lines, decode_partitions)).where(~F.col("is_blank"))
    judged = _judged_with_counts(kept, "text")
    out = judged.select(*outcome_columns("text", ["file_path", "line_no"], "modified_at"))
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("outcome", "ingest_date")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start(sink_path)


def read_accepted(spark: SparkSession, sink_path: str, file_source: bool = False) -> DataFrame:
    """The raw table written by an ingest sink (committed files only)."""
    schema = RAW_FILE_EVENTS if file_source else RAW_EVENTS
    if not has_files(spark, sink_path):  # nothing has arrived yet
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(sink_path).where(F.col("outcome") == ACCEPTED)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_quarantine(spark: SparkSession, sink_path: str, file_source: bool = False) -> DataFrame:
    """The quarantined rows written by an ingest sink."""
    position = ["file_path", "line_no"] if file_source else ["src_partition", "src_offset"]
    stored = spark.read.parquet(sink_path).where(F.col("outcome") == QUARANTINED)
    return stored.select(*position, "received_at", "payload", "reason", "detail", "ingested_at")


class IngestCounters(StreamingQueryListener):
    """Stored and skipped counts of one run, from the metrics observed before the split.

    Counts are kept per batch id, so a batch reported twice (a retry) is
    counted once; they cover only the batches of this run.
    """

    def __init__(self, query_id: str | None = None):
        self.query_id = query_id
        self.batches: dict[int, tuple[int, int]] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        if self.query_id is not None and str(progress.id) != self.query_id:
            return
        row = progress.observedMetrics.get(COUNTS_METRIC)
        if row is not None:
            self.batches[progress.batchId] = (int(row["valid_count"]), int(row["invalid_count"]))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def collect_from(self, query: StreamingQuery, wait_seconds: float = 30.0) -> None:
        """Fold in the progress reports of a stopped query.

        Listener events arrive asynchronously and the query keeps only its
        most recent reports, so both are combined, waiting (boundedly) until
        every batch that read rows has been counted.
        """
        deadline = time.monotonic() + wait_seconds
        while True:
            pending = []
            for progress in query.recentProgress:
                row = (progress.observedMetrics or {}).get(COUNTS_METRIC)
                if row is not None:
                    self.batches[progress.batchId] = (int(row["valid_count"]), int(row["invalid_count"]))
                elif progress.numInputRows > 0 and progress.batchId not in self.batches:
                    pending.append(progress.batchId)
            if not pending:
                return
            if time.monotonic() > deadline:
                raise TimeoutError(f"no counts were reported for the batches {pending}")
            time.sleep(0.1)

    @property
    def valid_count(self) -> int:
        return sum(v for v, _ in self.batches.values())

    @property
    def invalid_count(self) -> int:
        return sum(i for _, i in self.batches.values())


def run_record_ingest(
    spark: SparkSession,
    records: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    decode_partitions: int | None = None,
) -> IngestCounters:
    """Ingest everything available now, stop cleanly and return this run's counters."""
    counters = IngestCounters()
    spark.streams.addListener(counters)
    try:
        query = start_record_ingest(records, sink_path, checkpoint_path, trigger="once",
                                    decode_partitions=decode_partitions)
        counters.query_id = str(query.id)
        query.awaitTermination()
        counters.collect_from(query)
    finally:
        spark.streams.removeListener(counters)
    return counters


def run_file_ingest(
    spark: SparkSession,
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    decode_partitions: int | None = None,
) -> IngestCounters:
    """Ingest every landed line available now, stop cleanly and return the counters."""
    counters = IngestCounters()
    spark.streams.addListener(counters)
    try:
        query = start_file_ingest(lines, sink_path, checkpoint_path, trigger="once",
                                  decode_partitions=decode_partitions)
        counters.query_id = str(query.id)
        query.awaitTermination()
        counters.collect_from(query)
    finally:
        spark.streams.removeListener(counters)
    return counters
