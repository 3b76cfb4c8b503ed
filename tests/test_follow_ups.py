"""Orders with their views and carts without orders, over batches in any order."""

import os
from datetime import timedelta

import pytest

import brute
from clickmill import jobs
from clickmill.sources.tables import read_table, stream_path
from clickmill.streaming import follow_ups

HOUR = timedelta(hours=1)


def _rows(df):
    return brute.normalize([tuple(r) for r in df.collect()])


def _of_type(raw, event_type, keys):
    rows = [r for r in brute.staged(raw) if r["event_type"] == event_type]
    return {(*[r[k] for k in keys], r["event_at"]) for r in rows if None not in (*[r[k] for k in keys], r["event_at"])}


def _order_views(raw):
    keys = ("user_id", "session_id", "sku")
    views = _of_type(raw, "page_view", keys)
    for order in _of_type(raw, "order_placed", keys):
        seen = [v[3] for v in views if v[:3] == order[:3] and timedelta(0) <= order[3] - v[3] <= HOUR]
        if seen:
            yield (*order, max(seen), (order[3] - max(seen)).total_seconds())


def _reminders(raw):
    clock = max(r["ingested_at"] for r in raw)
    orders = _of_type(raw, "order_placed", ("user_id", "sku"))
    for user, sku, added in _of_type(raw, "add_to_cart", ("user_id", "sku")):
        due = added + 24 * HOUR
        if due <= clock and not any(o[:2] == (user, sku) and added <= o[2] <= due for o in orders):
            yield user, sku, added, due


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_one_run_equals_the_plain_rules(spark, small_dir, odd_dir, folder):
    warehouse = small_dir if folder == "small" else odd_dir
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    views, reminders = list(_order_views(raw)), list(_reminders(raw))
    assert views and _rows(jobs.stream_order_views(spark, warehouse)) == brute.normalize(views)
    assert reminders and _rows(jobs.cart_reminders(spark, warehouse)) == brute.normalize(reminders)


def test_batches_in_any_order_with_restarts(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    landing, views, reminders = (os.path.join(workdir, name) for name in ("raw", "views", "reminders"))
    seen = []
    # By hash, then the latest events before the earliest, then some rows again.
    parts = ["hash(event_json) % 3 = 0", "hash(event_json) % 3 <> 0 and ingested_at >= '2026-03-12'",
             "hash(event_json) % 3 <> 0 and ingested_at < '2026-03-12'", "hash(event_json) % 7 = 0"]
    for part in parts:
        rows = raw.where(part)
        rows.coalesce(1).write.mode("append").parquet(landing)
        seen += [r.asDict() for r in rows.collect()]
        follow_ups.follow(stream_path(spark, landing, "raw_events"), follow_ups.order_view_writer, views)
        follow_ups.follow(stream_path(spark, landing, "raw_events"), follow_ups.reminder_writer, reminders)
        assert _rows(follow_ups.order_views(spark, views)) == brute.normalize(list(_order_views(seen)))
        assert _rows(follow_ups.open_reminders(spark, reminders)) == brute.normalize(list(_reminders(seen)))
    notices = spark.read.parquet(os.path.join(reminders, "notices"))
    assert notices.where("change < 0").count() > 0  # late orders withdrew some
    assert notices.groupBy("user_id", "sku", "at").sum("change").where("`sum(change)` not in (0, 1)").count() == 0
    # The last batch runs again.
    follow_ups.reminder_writer(reminders)(raw.where(parts[-1]), len(parts) - 1)
    assert _rows(follow_ups.open_reminders(spark, reminders)) == brute.normalize(list(_reminders(seen)))
