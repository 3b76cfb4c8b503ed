"""A small made-up raw table whose report results were worked out by hand."""

import json
from datetime import datetime, timedelta

import pytest

from clickmill.operators import funnel, metrics, quality, staging

# Made-up events: (n, event_type, user_id, sku, price, timestamp). n is the
# source offset; the row is stored at 2024-01-02 11:00:00 plus n seconds.
ROWS = [
    (1, "page_view", "u1", "SKU-10", 19.99, "2024-01-01T11:29:59+00:00"),
    (2, "page_view", "u2", "SKU-11", 250.00, "2024-01-01T11:30:00+00:00"),
    (3, "add_to_cart", "u2", "SKU-11", 250.00, "2024-01-01T11:45:00+00:00"),
    (4, "order_placed", "u2", "SKU-11", 250.00, "2024-01-01T12:00:00+00:00"),
    (5, "order_placed", "u3", "SKU-12", 125.00, "2024-01-02T09:12:00+00:00"),
    (6, "order_placed", "u3", "SKU-12", 125.00, "2024-01-02T09:12:00+00:00"),
    (7, "add_to_cart", "u3", "SKU-12", 125.00, "2024-01-02T09:11:00+00:00"),
    (8, "page_view", "u3", "SKU-12", 125.00, "2024-01-02T09:10:00+00:00"),
    (9, "order_placed", "u4", "SKU-13", 9.99, "2024-01-02T10:00:00+00:00"),
    (10, "page_view", "u1", "SKU-10", 19.99, "2024-01-02T12:15:00+00:00"),
    (11, "page_view", None, "SKU-10", 19.99, "2024-01-02T09:59:59+00:00"),
    (12, "page_view", "u5", "SKU-10", 19.99, "2024-01-02T11:20:00+02:00"),
    (13, "page_view", "u6", "SKU-10", 19.99, "nope"),
    (14, "page_view", "u7", "SKU-10", 0, "2024-01-02T09:30:00+00:00"),
]
AS_OF = datetime(2024, 1, 2, 11, 30)


@pytest.fixture(scope="module")
def raw(spark):
    stored = []
    for n, event_type, user, sku, price, ts in ROWS:
        payload = {"event_type": event_type, "user_id": user, "session_id": "s1", "sku": sku,
                   "price": price, "timestamp": ts}
        stored.append((json.dumps(payload), datetime(2024, 1, 2, 11) + timedelta(seconds=n), 0, n))
    return spark.createDataFrame(
        stored, "event_json string, ingested_at timestamp, src_partition int, src_offset bigint")


def test_counts(raw):
    assert metrics.total_events(raw).collect()[0].total_events == 14
    assert staging.stage_events(raw).count() == 13


def test_mart_funnel(raw):
    row = tuple(funnel.conversion_funnel(staging.stage_events(raw)).collect()[0])
    assert row == (6, 2, 3, 33.33, 150.0, 50.0)


def test_dashboard_funnel(raw):
    row = tuple(funnel.raw_funnel(staging.parse_raw_events(raw)).collect()[0])
    assert row == (7, 2, 3, 42.86, 28.57, 150.0)


def test_top_skus(raw):
    rows = [tuple(r) for r in metrics.top_skus(metrics.sku_orders_revenue(staging.parse_raw_events(raw))).collect()]
    assert sorted(rows, key=lambda r: (-r[2], r[0])) == [
        ("SKU-11", 1, 250.0), ("SKU-12", 2, 250.0), ("SKU-13", 1, 9.99)]


def test_hourly_counts(raw):
    rows = {(r.hour, r.event_type): r.event_count
            for r in metrics.hourly_event_counts(staging.parse_raw_events(raw), AS_OF).collect()}
    assert rows == {
        (datetime(2024, 1, 1, 11), "page_view"): 1,
        (datetime(2024, 1, 1, 11), "add_to_cart"): 1,
        (datetime(2024, 1, 1, 12), "order_placed"): 1,
        (datetime(2024, 1, 2, 9), "page_view"): 4,
        (datetime(2024, 1, 2, 9), "add_to_cart"): 1,
        (datetime(2024, 1, 2, 9), "order_placed"): 2,
        (datetime(2024, 1, 2, 10), "order_placed"): 1,
        (datetime(2024, 1, 2, 12), "page_view"): 1,
    }


def test_recent_feed_order(raw):
    feed = metrics.recent_events(raw, limit=20).collect()
    assert [r.event_time for r in feed] == [ts for *_, ts in sorted(ROWS, reverse=True)]


def test_data_tests(raw):
    staged = staging.stage_events(raw)
    report = {(r.model, r.column_name, r.test): r for r in
              quality.dq_report(staged, funnel.conversion_funnel(staged)).collect()}
    assert set(report.values()) == set(quality.dq_report(staged).collect())
    failing = {k: r.failures for k, r in report.items() if not r.passed}
    assert failing == {("stg_events", "user_id", "not_null"): 1, ("stg_events", "event_at", "not_null"): 1}
    assert len(report) == 11


def test_empty_table(spark, raw):
    empty = raw.limit(0)
    assert tuple(funnel.conversion_funnel(staging.stage_events(empty)).collect()[0]) == (None,) * 6
    assert tuple(funnel.raw_funnel(staging.parse_raw_events(empty)).collect()[0]) == (None,) * 6
    assert metrics.total_events(empty).collect()[0].total_events == 0
    assert funnel.has_data(funnel.raw_funnel(staging.parse_raw_events(empty))).collect()[0].has_data is False
    stages = funnel.funnel_stages(funnel.raw_funnel(staging.parse_raw_events(empty))).collect()
    assert [(r.step, r.users, r.pct_of_initial) for r in sorted(stages)] == [(1, None, None), (2, None, None), (3, None, None)]
    kpi = funnel.kpi_summary(staging.parse_raw_events(empty)).collect()[0]
    assert tuple(kpi) == (0, None, None, None, None, None, None)
    nulls = {r.column_name: r.null_rows for r in quality.dq_not_null(
        staging.stage_events(empty), funnel.conversion_funnel(staging.stage_events(empty))).collect()}
    assert nulls["user_id"] == 0 and nulls["total_visitors"] == 1
    assert nulls == {r.column_name: r.null_rows for r in quality.dq_not_null(staging.stage_events(empty)).collect()}
