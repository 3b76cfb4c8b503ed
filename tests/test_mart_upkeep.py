"""The mart kept from new events alone, and jobs that run at a pace until they are stopped."""

import os
import signal
import threading
import time
from datetime import datetime, timedelta

import pytest

import brute
from clickmill import jobs
from clickmill.plans import flow
from clickmill.schemas import RAW_EVENTS
from clickmill.sources.tables import read_table, stream_path
from clickmill.streaming import ingest, mart, pace


@pytest.fixture(scope="module", params=["small", "odd"])
def warehouse(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _history(raw):
    """The mart over all events stored up to the end of each storage date."""
    dates = sorted({r["ingested_at"].date() for r in raw})
    rows = ((d, brute.conversion_funnel([r for r in raw if r["ingested_at"].date() <= d])) for d in dates)
    return brute.normalize([(d, *(funnel[0] if funnel else (None,) * 6)) for d, funnel in rows])


def test_history_equals_rebuilds(spark, warehouse):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    got = [tuple(r) for r in jobs.funnel_mart_history(spark, warehouse).collect()]
    assert brute.normalize(got) == _history(raw)


def test_history_in_parts_and_out_of_order(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    landing, root = os.path.join(workdir, "raw"), os.path.join(workdir, "mart")
    # The middle third is stored first, then the oldest events, then the latest.
    times = sorted(r.ingested_at for r in raw.select("ingested_at").collect())
    low, high = times[len(times) // 3], times[2 * len(times) // 3]
    for part in (raw.where((raw.ingested_at > low) & (raw.ingested_at <= high)), raw.where(raw.ingested_at <= low),
                 raw.where(raw.ingested_at > high), raw.limit(0)):
        part.coalesce(1).write.mode("append").parquet(landing)
        mart.update_mart(stream_path(spark, landing, "raw_events"), root)
    rows = [tuple(r) for r in mart.mart_history(spark, root).collect()]
    assert brute.normalize(rows) == _history(brute.load(os.path.join(small_dir, "raw_events.parquet")))
    assert tuple(mart.current_mart(spark, root).first()) == rows[-1][1:]
    # A batch that runs again changes nothing.
    mart.mart_writer(root)(raw.where(raw.ingested_at > high), 2)
    assert [tuple(r) for r in mart.mart_history(spark, root).collect()] == rows


def test_before_any_staged_event(spark, workdir):
    # Made-up event of an unknown type.
    rows = [('{"event_type": "ping", "user_id": "u", "price": 1}', datetime(2026, 3, 1), 0, 1)]
    mart.mart_writer(workdir)(spark.createDataFrame(rows, RAW_EVENTS), 0)
    assert [tuple(r) for r in mart.mart_history(spark, workdir).collect()] == [(datetime(2026, 3, 1).date(), *[None] * 6)]
    assert tuple(mart.current_mart(spark, workdir).first()) == (None,) * 6


def test_the_mart_is_right_after_each_round_and_a_stop_file_ends_the_job(spark, small_dir, workdir, caplog):
    messages = read_table(spark, small_dir, "event_messages").orderBy("src_offset")
    landing, store = os.path.join(workdir, "topic"), os.path.join(workdir, "store")
    parts = [messages.where("src_offset % 2 = 0"), messages.where("src_offset % 2 = 1")]
    parts[0].coalesce(1).write.parquet(landing)
    seen = []
    update = flow.update_models

    def watched(session, root):
        update(session, root)
        accepted = ingest.read_accepted(session, os.path.join(root, "events")).collect()
        funnel = brute.conversion_funnel([r.asDict() for r in accepted])[0]
        assert tuple(mart.current_mart(session, os.path.join(root, "models")).first()) == funnel
        seen.append(len(accepted))
        if len(seen) == 1:
            parts[1].coalesce(1).write.mode("append").parquet(landing)
        else:
            open(os.path.join(root, "STOP"), "w").close()

    flow.update_models = watched
    try:
        with caplog.at_level("INFO"):
            final = flow.ingest_to_mart(spark, stream_path(spark, landing, "event_messages"), store, every="1 second").first()
    finally:
        flow.update_models = update
    assert len(seen) == 2 and seen[1] == final.stored_events > seen[0]
    assert f"{final.stored_events} events stored, {final.skipped_events} skipped" in caplog.text


def test_an_interrupt_lets_the_run_in_progress_finish():
    finished = []

    def run():
        threading.Timer(0.1, signal.raise_signal, [signal.SIGINT]).start()
        time.sleep(0.3)
        finished.append(True)

    assert pace.repeat(run, "1 hour") == 1 and finished == [True]
    assert signal.getsignal(signal.SIGINT) is not None
    assert pace.repeat(lambda: None, None) == 1
    started = time.monotonic()
    assert pace.repeat(lambda: None, "100 ms", lambda: time.monotonic() - started > 0.35) >= 3
    assert timedelta(seconds=time.monotonic() - started) < timedelta(seconds=10)
