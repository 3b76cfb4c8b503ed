"""Every batch report checked against its brute-force statement on the small and odd tables."""

import os

import pytest

import brute
from clickmill import jobs

REPORTS_ON_RAW = {
    "conversion_funnel": brute.conversion_funnel,
    "raw_funnel": brute.raw_funnel,
    "user_journey": brute.user_journey,
    "daily_funnel": brute.daily_funnel,
    "sku_funnel": brute.sku_funnel,
    "session_funnel": brute.session_funnel,
    "user_order_summary": brute.user_order_summary,
    "top_active_users": brute.top_active_users,
    "abandoned_carts": brute.abandoned_carts,
    "time_to_first_order": brute.time_to_first_order,
    "sku_orders_revenue": brute.sku_orders_revenue,
    "top_skus": brute.top_skus,
    "recent_events": brute.recent_events,
    "daily_sales_summary": brute.daily_sales_summary,
    "hourly_revenue": brute.hourly_revenue,
    "sku_price_changes": brute.sku_price_changes,
    "future_dated_events": brute.future_dated_events,
    "dq_not_null": brute.dq_not_null,
    "dq_accepted_values": brute.dq_accepted_values,
    "suspect_key_variants": brute.suspect_key_variants,
    "replay_duplicates": brute.replay_duplicates,
    "offset_coverage": brute.offset_coverage,
    "ingest_latency_by_hour": brute.ingest_latency_by_hour,
    "stream_hourly_counts": brute.hourly_counts_all,
    "ingest_outages": brute.ingest_outages,
}

REPORTS_ON_MESSAGES = {
    "validate_events": brute.validate,
    "duplicate_payloads": brute.duplicate_payloads,
    "extra_key_inventory": brute.extra_key_inventory,
    "late_arrivals": brute.late_arrivals,
    "reject_rate_by_hour": brute.reject_rate_by_hour,
}


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def warehouse(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name", sorted(REPORTS_ON_RAW))
def test_report_on_raw(spark, warehouse, name):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    expected = REPORTS_ON_RAW[name](raw)
    got = _rows(getattr(jobs, name)(spark, warehouse))
    assert brute.normalize(got) == brute.normalize(expected)


@pytest.mark.parametrize("name", sorted(REPORTS_ON_MESSAGES))
def test_report_on_messages(spark, warehouse, name):
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    expected = REPORTS_ON_MESSAGES[name](messages)
    got = _rows(getattr(jobs, name)(spark, warehouse))
    assert brute.normalize(got) == brute.normalize(expected)


def test_hourly_event_counts(spark, warehouse):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    as_of = max(r["ingested_at"] for r in raw)
    expected = brute.hourly_event_counts(raw, as_of)
    got = _rows(jobs.hourly_event_counts(spark, warehouse, as_of=as_of))
    assert expected and brute.normalize(got) == brute.normalize(expected)


def test_offsets_reports(spark, warehouse):
    commits = brute.load(os.path.join(warehouse, "group_offsets.parquet"))
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    got = _rows(jobs.committed_positions(spark, warehouse))
    assert brute.normalize(got) == brute.normalize(brute.committed_positions(commits))
    got = _rows(jobs.consumer_lag(spark, warehouse))
    assert brute.normalize(got) == brute.normalize(brute.consumer_lag(commits, messages))


def test_landed_file_inventory(spark, warehouse):
    lines = brute.load(os.path.join(warehouse, "event_files.parquet"))
    got = _rows(jobs.landed_file_inventory(spark, warehouse))
    assert brute.normalize(got) == brute.normalize(brute.landed_file_inventory(lines))


def test_counts_add_up(spark, warehouse):
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    counts = jobs.ingest_counts(spark, warehouse).collect()[0]
    assert counts.valid_count + counts.invalid_count == len(messages)
    per_reason = jobs.reject_reason_counts(spark, warehouse).collect()
    assert sum(r.records for r in per_reason) == len(messages)
    ok = sum(r.records for r in per_reason if r.reason == "ok")
    assert ok == counts.valid_count
    quarantined = jobs.quarantine_rejects(spark, warehouse).count()
    assert quarantined == counts.invalid_count


def test_kpis_and_stages(spark, warehouse):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    funnel = brute.raw_funnel(raw)[0]
    kpi = jobs.kpi_summary(spark, warehouse).collect()[0]
    assert tuple(kpi) == (len(raw), *funnel)
    stages = sorted(_rows(jobs.funnel_stages(spark, warehouse)))
    assert [s[2] for s in stages] == list(funnel[:3])
    assert stages[0][3] == 100.0
    display = jobs.kpi_display(spark, warehouse).collect()[0]
    assert display.total_events == f"{len(raw):,}"
    assert display.overall_conversion == f"{funnel[3]!r}%"
    assert jobs.has_data(spark, warehouse).collect()[0].has_data is True
    assert jobs.total_events(spark, warehouse).collect()[0].total_events == len(raw)


def test_approximate_reports_within_bounds(spark, warehouse):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    staged = [r for r in brute.staged(raw) if r["user_id"] is not None]
    got = jobs.approx_funnel_users(spark, warehouse).collect()[0]
    for value, step in zip(got, brute.TYPES):
        exact = len({r["user_id"] for r in staged if r["event_type"] == step})
        assert abs(value - exact) <= max(0.03 * exact, 2), (step, value, exact)
    views = [r["sku"] for r in brute.staged(raw) if r["event_type"] == "page_view" and r["sku"] is not None]
    counts = {}
    for s in views:
        counts[s] = counts.get(s, 0) + 1
    popular = {r.sku: r.views for r in jobs.approx_popular_skus(spark, warehouse).collect()}
    n = len(views)
    for sku, c in counts.items():
        if c >= 0.01 * n:
            assert sku in popular
        if c < 0.009 * n:
            assert sku not in popular
    for sku, est in popular.items():
        assert abs(est - counts[sku]) <= 0.001 * n


def test_latency_percentiles_ranks(spark, warehouse):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    import math
    from collections import defaultdict
    from datetime import timedelta
    per_day = defaultdict(list)
    for r in brute.parsed(raw):
        if r["src_partition"] is not None and r["event_at"] is not None:
            per_day[r["ingested_at"].date()].append((r["ingested_at"] - r["event_at"]) / timedelta(seconds=1))
    got = {r.ingest_date: r for r in jobs.ingest_latency_percentiles(spark, warehouse).collect()}
    assert set(got) == set(per_day)
    for day, lats in per_day.items():
        lats.sort()
        n = len(lats)
        assert got[day].events == n
        for q, value in ((0.5, got[day].p50_seconds), (0.95, got[day].p95_seconds), (0.99, got[day].p99_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lats) if abs(x - value) < 1e-6]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1), (day, q)


def test_top_skus_display(spark, warehouse):
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    expected = [(s, f"{n:,}", None if r is None else f"${r:,.2f}") for s, n, r in brute.top_skus(raw)]
    got = [tuple(r) for r in jobs.top_skus_display(spark, warehouse).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
