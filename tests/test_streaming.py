"""Streaming jobs: restarts on one checkpoint, late and out-of-order files, stream equals batch."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from clickmill.functions.time import utc_date
from clickmill.operators import funnel, metrics, staging
from clickmill.sources.tables import read_path, stream_path
from clickmill.streaming import ingest as stream_ingest
from clickmill.streaming import live, sinks


def _split_table(src: str, dest_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in a staging folder (not yet visible to the stream)."""
    table = pq.read_table(src)
    os.makedirs(dest_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _deliver(path: str, landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    os.replace(path, os.path.join(landing, os.path.basename(path)))


def _rows(df):
    return brute.normalize([tuple(r) for r in df.collect()])


@pytest.fixture()
def raw_parts(small_dir, workdir):
    staged = _split_table(os.path.join(small_dir, "raw_events.parquet"), os.path.join(workdir, "pending"), 4)
    return staged, os.path.join(workdir, "landing")


LIVE = ["funnel", "hourly", "top_skus", "recent", "total", "daily_active_users"]


@pytest.mark.parametrize("name", LIVE)
def test_live_metric_survives_restarts_and_late_files(spark, workdir, raw_parts, name):
    parts, landing = raw_parts
    root = os.path.join(workdir, "live")
    # Deliver files newest-first across three runs on one checkpoint.
    for batch in ([parts[3]], [parts[1], parts[2]], [parts[0]]):
        for p in batch:
            _deliver(p, landing)
        query = live.start_live_metric(spark, stream_path(spark, landing, "raw_events"), name, root)
        query.awaitTermination()
    got = live.read_live_metric(spark, root, name)
    raw = read_path(spark, landing, "raw_events")
    parsed = staging.parse_raw_events(raw)
    expected = {
        "funnel": lambda: funnel.raw_funnel(parsed),
        "hourly": lambda: metrics.hourly_counts(parsed),
        "top_skus": lambda: metrics.top_skus(metrics.sku_orders_revenue(parsed)),
        "recent": lambda: metrics.recent_events(raw),
        "total": lambda: metrics.total_events(raw),
    }
    if name == "daily_active_users":
        rows = {r.event_date: r for r in got.collect()}
        batch = staging.stage_events(raw).where("event_at is not null")
        exact = batch.groupBy(utc_date(F.col("event_at")).alias("d")).agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
        ).collect()
        assert len(rows) == len(exact)
        for e in exact:
            assert rows[e.d].events == e.events
            assert abs(rows[e.d].active_users - e.users) <= max(0.05 * e.users, 2)
        return
    assert _rows(got) == _rows(expected[name]())


def test_live_metrics_before_any_row(spark, workdir):
    root = os.path.join(workdir, "live-empty")
    assert [tuple(r) for r in live.read_live_metric(spark, root, "funnel").collect()] == [(None,) * 6]
    assert [tuple(r) for r in live.read_live_metric(spark, root, "total").collect()] == [(0,)]
    assert live.read_live_metric(spark, root, "recent").count() == 0


def test_record_ingest_resumes_and_counts(spark, small_dir, workdir):
    parts = _split_table(os.path.join(small_dir, "event_messages.parquet"), os.path.join(workdir, "pending"), 3)
    landing = os.path.join(workdir, "topic")
    sink, checkpoint = os.path.join(workdir, "events"), os.path.join(workdir, "ckpt")
    totals = [0, 0]
    for p in parts:
        _deliver(p, landing)
        counters = stream_ingest.run_record_ingest(spark, stream_path(spark, landing, "event_messages"),
                                                   sink, checkpoint)
        totals[0] += counters.valid_count
        totals[1] += counters.invalid_count
    # A run with nothing new stores and counts nothing.
    idle = stream_ingest.run_record_ingest(spark, stream_path(spark, landing, "event_messages"), sink, checkpoint)
    assert (idle.valid_count, idle.invalid_count) == (0, 0)

    messages = brute.load(os.path.join(small_dir, "event_messages.parquet"))
    reasons = {(m["src_partition"], m["src_offset"]): brute.R.reason_of(m["value"]) for m in messages}
    accepted = stream_ingest.read_accepted(spark, sink)
    stored = [(r.src_partition, r.src_offset) for r in accepted.collect()]
    assert sorted(stored) == sorted(k for k, v in reasons.items() if v == "ok")
    quarantined = stream_ingest.read_quarantine(spark, sink).collect()
    assert sorted((r.src_partition, r.src_offset, r.reason) for r in quarantined) == sorted(
        (*k, v) for k, v in reasons.items() if v != "ok")
    assert totals == [len(stored), len(quarantined)]
    # Stored payloads carry the same fields as the records they came from.
    by_pos = {(m["src_partition"], m["src_offset"]): m["value"] for m in messages}
    for r in accepted.collect():
        assert brute.R.parse_row(r.event_json) == brute.R.parse_row(by_pos[(r.src_partition, r.src_offset)])


def test_file_ingest_skips_blank_lines(spark, small_dir, workdir):
    lines = brute.load(os.path.join(small_dir, "event_files.parquet"))
    sink, checkpoint = os.path.join(workdir, "events"), os.path.join(workdir, "ckpt")
    stream_ingest.run_file_ingest(spark, stream_path(spark, os.path.join(small_dir, "event_files.parquet"),
                                                     "event_files"), sink, checkpoint)
    got = sorted((r.file_path, r.line_no) for r in stream_ingest.read_accepted(spark, sink, file_source=True).collect())
    inventory = {row[0]: row for row in brute.landed_file_inventory(lines)}
    assert len(got) == sum(row[3] for row in inventory.values())
    rejected = stream_ingest.read_quarantine(spark, sink, file_source=True).count()
    assert rejected == sum(row[4] for row in inventory.values())


def test_file_ingest_stream_equals_batch(spark, small_dir, workdir):
    from clickmill.operators.files import accepted_lines, rejected_lines
    from clickmill.sources.tables import read_table
    lines = read_table(spark, small_dir, "event_files")
    sink, checkpoint = os.path.join(workdir, "events"), os.path.join(workdir, "ckpt")
    stream_ingest.run_file_ingest(spark, stream_path(spark, os.path.join(small_dir, "event_files.parquet"),
                                                     "event_files"), sink, checkpoint, decode_partitions=4)
    streamed = stream_ingest.read_accepted(spark, sink, file_source=True)
    batch = accepted_lines(lines)
    assert sorted((r.file_path, r.line_no, r.event_json) for r in streamed.collect()) == \
        sorted((r.file_path, r.line_no, r.event_json) for r in batch.collect())
    quarantined = stream_ingest.read_quarantine(spark, sink, file_source=True)
    assert sorted((r.file_path, r.line_no, r.reason, r.detail) for r in quarantined.collect()) == \
        sorted((r.file_path, r.line_no, r.reason, r.detail) for r in rejected_lines(lines).collect())


def test_live_dashboard_on_a_timer_stops_cleanly(spark, small_dir, workdir):
    root = os.path.join(workdir, "timed")
    source = stream_path(spark, os.path.join(small_dir, "raw_events.parquet"), "raw_events")
    started = live.start_live_dashboard(spark, source, root, trigger="1 second")
    try:
        for query in started.queries.values():
            query.processAllAvailable()
    finally:
        started.stop()
    assert all(not q.isActive for q in started.queries.values())
    rows = {r.section: r.item for r in live.live_dashboard_rows(spark, root).collect()}
    raw = read_path(spark, os.path.join(small_dir, "raw_events.parquet"), "raw_events")
    assert rows["total"] == f'{{"total_events":{raw.count()}}}'
    expected = funnel.raw_funnel(staging.parse_raw_events(raw)).collect()[0]
    assert f'"total_visitors":{expected.total_visitors}' in rows["funnel"]


def test_landed_file_stream_reads_only_new_files(spark, workdir):
    import json as _json

    from clickmill.sources.files import stream_landed_files
    landing = os.path.join(workdir, "landing")
    sink, checkpoint = os.path.join(workdir, "events"), os.path.join(workdir, "ckpt")

    def event(user):
        # Made-up upload content.
        return _json.dumps({"event_type": "page_view", "user_id": user, "session_id": "s", "sku": "SKU-1",
                            "price": 2.5, "timestamp": "2026-03-01T00:00:00Z"}, separators=(",", ":"))

    def land(relative, lines):
        path = os.path.join(landing, relative)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")

    land("dt=2026-03-01/mobile-1-1.jsonl", [event("u1"), "", event("u2"), "{broken"])
    first = stream_ingest.run_file_ingest(spark, stream_landed_files(spark, landing), sink, checkpoint)
    assert (first.valid_count, first.invalid_count) == (2, 1)
    land("dt=2026-03-01/retry/mobile-1-1.jsonl", [event("u1"), "", event("u2"), "{broken"])
    land("dt=2026-03-02/mobile-1-2.jsonl", [event("u3")])
    second = stream_ingest.run_file_ingest(spark, stream_landed_files(spark, landing), sink, checkpoint)
    assert (second.valid_count, second.invalid_count) == (3, 1)
    stored = stream_ingest.read_accepted(spark, sink, file_source=True).collect()
    assert len(stored) == 5
    assert sorted(r.line_no for r in stored if r.file_path.endswith("dt=2026-03-01/mobile-1-1.jsonl")) == [1, 3]


def test_results_of_many_batches_and_restarts_keep_to_the_same_folders(spark, workdir):
    root = os.path.join(workdir, "totals")
    for start in (0, 7, 14):  # three runs, each with a writer of its own
        write = sinks.snapshot_writer(root)
        for batch_id in range(start, start + 7):
            write(spark.range(batch_id).selectExpr("count(*) as total_events"), batch_id)
            assert sinks.read_latest(spark, root, "total_events long").first().total_events == batch_id
    assert len([name for name in os.listdir(root) if not name.startswith(".")]) == sinks.SLOTS
    # A batch that died half-way leaves the result before it in place.
    spark.range(3).selectExpr("id as total_events").write.mode("overwrite").parquet(sinks.epoch_path(root, 21))
    assert sinks.read_latest(spark, root, "total_events long").first().total_events == 20
