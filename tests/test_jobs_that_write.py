"""Jobs that write tables: reruns, marks, merges, commit logs and snapshots."""

import json
import os
from datetime import datetime

import pytest

import brute
from clickmill.operators import funnel, metrics, quality, staging
from clickmill.plans import dashboard, ingest, models, raw_table
from clickmill.sources import files, kafka
from clickmill.sources.tables import read_table


def _rows(df):
    return brute.normalize([tuple(r) for r in df.collect()])


def test_refresh_models_replaces_and_tests(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    first = _rows(models.refresh_models(spark, raw, workdir))
    again = _rows(models.refresh_models(spark, raw, workdir))
    assert first == again == brute.normalize(brute.conversion_funnel(brute.load(os.path.join(small_dir, "raw_events.parquet"))))
    tests = spark.read.parquet(os.path.join(workdir, models.TESTS_TABLE))
    assert tests.count() == 11
    assert spark.table(models.STAGING_TABLE).count() == staging.stage_events(raw).count()


def test_refresh_models_on_empty_table(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events").limit(0)
    mart = models.refresh_models(spark, raw, workdir).collect()
    assert [tuple(r) for r in mart] == [(None,) * 6]
    results = {(r.model, r.column_name, r.test): r for r in spark.read.parquet(
        os.path.join(workdir, models.TESTS_TABLE)).collect()}
    assert sum(not r.passed for r in results.values()) == 4
    assert all(r.failures == 0 for (m, _, _), r in results.items() if m == "stg_events")


def test_incremental_runs_add_up_to_one_full_run(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    times = sorted(r.ingested_at for r in raw.select("ingested_at").collect())
    cut = times[len(times) // 2]
    staged_path, mark_path = os.path.join(workdir, "stg"), os.path.join(workdir, "mark")
    first = models.incremental_stage_events(spark, raw.where(raw.ingested_at <= cut), staged_path, mark_path)
    mark = models.read_high_water_mark(spark, mark_path)
    assert mark.replace(tzinfo=None) == cut
    second = models.incremental_stage_events(spark, raw, staged_path, mark_path, since=mark)
    assert first.count() + second.count() == staging.stage_events(raw).count()
    assert _rows(models.read_staging(spark, staged_path)) == _rows(staging.stage_events(raw))
    assert models.read_high_water_mark(spark, mark_path).replace(tzinfo=None) == times[-1]


def test_backfill_overwrites_only_its_dates(spark, small_dir, workdir):
    parsed = staging.parse_raw_events(read_table(spark, small_dir, "raw_events"))
    path = os.path.join(workdir, "hourly")
    full = _rows(models.hourly_counts_backfill(parsed, path))
    one_day = parsed.where("event_at >= '2026-03-05' and event_at < '2026-03-06'")
    again = _rows(models.hourly_counts_backfill(one_day, path))
    assert again == full


def test_dedupe_keeps_unpositioned_rows(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    out = raw_table.write_deduplicated(raw, os.path.join(workdir, "dedup"))
    rows = brute.load(os.path.join(small_dir, "raw_events.parquet"))
    positions = {(r["src_partition"], r["src_offset"]) for r in rows if r["src_partition"] is not None}
    unpositioned = [r for r in rows if r["src_partition"] is None or r["src_offset"] is None]
    assert out.count() == len(positions) + len(unpositioned)
    earliest = {}
    for r in rows:
        key = (r["src_partition"], r["src_offset"])
        if key in positions:
            earliest[key] = min(earliest.get(key, r["ingested_at"]), r["ingested_at"])
    for r in out.where("src_partition is not null").collect():
        assert r.ingested_at == earliest[(r.src_partition, r.src_offset)]
    assert quality.replay_duplicates(out).count() == 0


def test_upsert_twice_adds_once(spark, small_dir, workdir):
    stored = read_table(spark, small_dir, "raw_events")
    messages = read_table(spark, small_dir, "event_messages")
    before = stored.count()
    once = raw_table.upsert_raw_events(spark, stored, messages, os.path.join(workdir, "first"))
    merged = once.count()
    again = raw_table.upsert_raw_events(spark, once, messages, os.path.join(workdir, "second")).count()
    rows = brute.load(os.path.join(small_dir, "raw_events.parquet"))
    stored = {(r["src_partition"], r["src_offset"]) for r in rows}
    new = [m for m in brute.load(os.path.join(small_dir, "event_messages.parquet"))
           if (m["src_partition"], m["src_offset"]) not in stored and brute.R.reason_of(m["value"]) == "ok"]
    assert merged == before + len(new) == again


def test_resume_from_committed_positions(spark, small_dir, workdir):
    messages = read_table(spark, small_dir, "event_messages")
    commits = read_table(spark, small_dir, "group_offsets")
    stored = ingest.resume_ingest_from_offsets(
        spark, messages, commits, os.path.join(workdir, "events"), os.path.join(workdir, "log"))
    positions = {p: off for g, t, p, off, *_ in brute.committed_positions(
        brute.load(os.path.join(small_dir, "group_offsets.parquet")))
        if g == "storefront-ingest-v1" and t == "storefront.events"}
    all_msgs = brute.load(os.path.join(small_dir, "event_messages.parquet"))
    pending = [m for m in all_msgs if m["src_offset"] >= positions.get(m["src_partition"], -1)]
    expected = sorted((m["src_partition"], m["src_offset"]) for m in pending if brute.R.reason_of(m["value"]) == "ok")
    assert sorted((r.src_partition, r.src_offset) for r in stored.collect()) == expected
    log = ingest.read_commit_log(spark, os.path.join(workdir, "log")).collect()
    ends = {}
    for m in pending:
        ends[m["src_partition"]] = max(ends.get(m["src_partition"], -1), m["src_offset"] + 1)
    assert {r.src_partition: r.committed_offset for r in log} == ends


def test_publish_round_trip(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    published = kafka.publish_events(raw, sink_path=os.path.join(workdir, "topic"))
    assert published.count() == raw.count()
    assert published.where("msg_key is not null").count() == 0
    for r in published.limit(200).collect():
        assert sorted(json.loads(r.value)) == sorted(brute.R.REQUIRED)


def test_dashboard_snapshot_sections(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_events")
    as_of = datetime(2026, 3, 20)
    snap = dashboard.load_snapshot(spark, raw, as_of)
    assert snap.error is None
    parsed = staging.parse_raw_events(raw)
    assert _rows(snap.funnel) == _rows(funnel.raw_funnel(parsed))
    assert _rows(snap.hourly) == _rows(metrics.hourly_event_counts(parsed, as_of))
    assert _rows(snap.top_skus) == _rows(metrics.top_skus(metrics.sku_orders_revenue(parsed)))
    assert _rows(snap.recent) == _rows(metrics.recent_events(raw))
    rows = snap.as_rows(spark).collect()
    assert {r.section for r in rows} == set(dashboard.SECTIONS)


def test_dashboard_snapshot_reports_errors(spark, workdir):
    missing = spark.read.schema("event_json string, ingested_at timestamp, src_partition int, src_offset bigint")
    os.makedirs(os.path.join(workdir, "raw"))
    # A made-up corrupt file standing in for a damaged table.
    with open(os.path.join(workdir, "raw", "part-0.parquet"), "w") as f:
        f.write("not parquet")
    snap = dashboard.load_snapshot(spark, missing.parquet(os.path.join(workdir, "raw")))
    assert snap.error
    assert [r.section for r in snap.as_rows(spark).collect()] == ["error"]


def test_landed_files_reader(spark, workdir):
    landing = os.path.join(workdir, "landing", "dt=2026-03-02")
    os.makedirs(os.path.join(landing, "retry"))
    good = '{"event_type":"page_view","user_id":"u1","session_id":"s1","sku":"SKU-1","price":1.5,"timestamp":"2026-03-01T00:00:00Z"}'
    # Made-up upload: BOM on line 1, CRLF endings, a blank line and a cut-off last line.
    text = "﻿" + good + "\r\n" + "   \r\n" + good.replace("u1", "u2") + "\r\n" + good[:30]
    for path in (os.path.join(landing, "mobile-1-1.jsonl"), os.path.join(landing, "retry", "mobile-1-1.jsonl")):
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    lines = files.read_landed_files(spark, os.path.join(workdir, "landing"), relative_to=workdir)
    assert sorted({r.file_path for r in lines.collect()}) == [
        "landing/dt=2026-03-02/mobile-1-1.jsonl", "landing/dt=2026-03-02/retry/mobile-1-1.jsonl"]
    rows = sorted((r.file_path.endswith("retry/mobile-1-1.jsonl"), r.line_no, r.line) for r in lines.collect())
    assert [r[1] for r in rows] == [1, 2, 3, 4, 1, 2, 3, 4]
    from clickmill.operators.files import landed_file_inventory
    inventory = {r.is_retry: r for r in landed_file_inventory(lines).collect()}
    for is_retry in (False, True):
        r = inventory[is_retry]
        assert (r.lines, r.blank_lines, r.accepted_lines, r.rejected_lines) == (4, 1, 2, 1)


def test_incremental_retry_does_not_duplicate(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    staged_path, mark_path = os.path.join(workdir, "stg"), os.path.join(workdir, "mark")
    models.incremental_stage_events(spark, raw, staged_path, mark_path)
    # A retry of the same run (its mark was never used) replaces, not appends.
    models.incremental_stage_events(spark, raw, staged_path, mark_path)
    assert models.read_staging(spark, staged_path).count() == staging.stage_events(raw).count()


def test_resume_retry_stores_each_position_once(spark, small_dir, workdir):
    messages = read_table(spark, small_dir, "event_messages")
    commits = read_table(spark, small_dir, "group_offsets")
    events, log, second_log = (os.path.join(workdir, p) for p in ("events", "log", "second_log"))
    ingest.resume_ingest_from_offsets(spark, messages, commits, events, log)
    first = spark.read.parquet(events).count()
    # A retry from the same (uncommitted) positions stores nothing new, rejects included, but commits them.
    assert ingest.resume_ingest_from_offsets(spark, messages, commits, events, second_log).count() == 0
    stored = spark.read.parquet(events)
    assert stored.count() == first
    assert stored.groupBy("src_partition", "src_offset").count().where("count > 1").count() == 0
    offsets = [sorted(r[2:4] for r in ingest.read_commit_log(spark, path).collect()) for path in (log, second_log)]
    assert offsets[0] == offsets[1]


def test_dashboard_snapshot_on_odd_and_empty_tables(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_events")
    as_of = datetime(2026, 3, 25)
    snap = dashboard.load_snapshot(spark, raw, as_of)
    parsed = staging.parse_raw_events(raw)
    assert _rows(snap.funnel) == _rows(funnel.raw_funnel(parsed))
    assert _rows(snap.hourly) == _rows(metrics.hourly_event_counts(parsed, as_of))
    assert _rows(snap.top_skus) == _rows(metrics.top_skus(metrics.sku_orders_revenue(parsed)))
    assert snap.total.collect()[0].total_events == raw.count()
    empty = dashboard.load_snapshot(spark, raw.limit(0), as_of)
    assert [tuple(r) for r in empty.funnel.collect()] == [(None,) * 6]
    assert empty.total.collect()[0].total_events == 0
    assert empty.hourly.count() == empty.top_skus.count() == empty.recent.count() == 0


def test_staging_without_its_mark_adds_no_row_twice(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    cut = sorted(r.ingested_at for r in raw.select("ingested_at").collect())[100]
    staged_path, mark_path = os.path.join(workdir, "stg"), os.path.join(workdir, "mark")
    models.incremental_stage_events(spark, raw.where(raw.ingested_at <= cut), staged_path, mark_path)
    # The first run's mark is lost: the next run stages everything anew in its place.
    lost = os.path.join(workdir, "lost")
    models.incremental_stage_events(spark, raw, staged_path, lost, models.read_high_water_mark(spark, lost))
    assert models.read_staging(spark, staged_path).count() == staging.stage_events(raw).count()
    # After a second run, a lost mark stops the job.
    later = models.read_high_water_mark(spark, mark_path)
    models.incremental_stage_events(spark, raw.limit(0), staged_path, lost, later)
    models.incremental_stage_events(spark, raw, os.path.join(workdir, "two"), mark_path, later)
    with pytest.raises(ValueError, match="no mark"):
        models.incremental_stage_events(spark, raw, os.path.join(workdir, "two"), lost)
