"""Customer reports and history jobs against plain statements of their rules."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest

import brute
from clickmill import jobs


@pytest.fixture(scope="module", params=["small", "odd"])
def warehouse(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def raw(warehouse):
    return brute.load(os.path.join(warehouse, "raw_events.parquet"))


def _rows(df):
    return brute.normalize([tuple(r) for r in df.collect()])


def _is_staged(r):
    return r["event_type"] in brute.TYPES and r["price"] is not None and r["price"] > 0


def test_broken_sessions(spark, warehouse, raw):
    sessions = defaultdict(list)
    for r in brute.staged(raw):
        if r["session_id"] is not None:
            sessions[r["user_id"], r["session_id"]].append(r)
    want = []
    for key, rows in sessions.items():
        types = {r["event_type"] for r in rows}
        flags = (
            "page_view" not in types, "order_placed" in types and "add_to_cart" not in types,
            len({r["sku"] for r in rows} - {None}) > 1, len({r["price"] for r in rows}) > 1,
        )
        if any(flags):
            want.append((*key, len(rows), *flags))
    assert want and _rows(jobs.broken_sessions(spark, warehouse)) == brute.normalize(want)


def test_cohort_retention(spark, warehouse, raw):
    dates = defaultdict(set)
    for r in brute.staged(raw):
        if r["user_id"] is not None and r["event_at"] is not None:
            dates[r["user_id"]].add(r["event_at"].date())
    active = Counter((min(d), (x - min(d)).days) for d in dates.values() for x in d)
    want = [(c, n, active[c, 0], k, k / active[c, 0]) for (c, n), k in active.items()]
    assert want and _rows(jobs.cohort_retention(spark, warehouse)) == brute.normalize(want)


def test_bought_together(spark, warehouse, raw):
    skus = defaultdict(set)
    for r in brute.staged(raw):
        if r["event_type"] == "order_placed" and r["user_id"] is not None and r["sku"] is not None:
            skus[r["user_id"]].add(r["sku"])
    buyers = Counter(s for own in skus.values() for s in own)
    shared = Counter(pair for own in skus.values() for pair in combinations(sorted(own), 2))
    want = [(a, b, n, buyers[a], buyers[b], n * len(skus) / (buyers[a] * buyers[b])) for (a, b), n in shared.items()]
    assert want and _rows(jobs.bought_together(spark, warehouse)) == brute.normalize(want)


def test_campaign_revenue(spark, warehouse, raw):
    touches, orders = defaultdict(list), []
    for stored, r in zip(raw, brute.parsed(raw)):
        if not _is_staged(r):
            continue
        source = json.loads(stored["event_json"]).get("utm_source")
        if isinstance(source, str) and r["user_id"] is not None and r["event_at"] is not None:
            touches[r["user_id"]].append((r["event_at"], source))
        if r["event_type"] == "order_placed":
            orders.append(r)
    prices = defaultdict(list)
    for r in orders:
        earlier = [t for t in touches[r["user_id"]] if r["event_at"] is not None and t[0] <= r["event_at"]]
        latest = max((t[0] for t in earlier), default=None)
        prices[min((s for at, s in earlier if at == latest), default=None)].append(r["price"])
    want = [(s, len(p), brute.money(p)) for s, p in prices.items()]
    assert len(want) > 1 and _rows(jobs.campaign_revenue(spark, warehouse)) == brute.normalize(want)


def test_hourly_series(spark, warehouse, raw):
    want = defaultdict(list)
    for hour, event_type, n in sorted(brute.hourly_event_counts(raw, datetime(2026, 3, 19, 12, 30)), key=lambda r: r[0]):
        want[event_type].append((hour, n))
    got = {r.event_type: r for r in jobs.hourly_series(spark, warehouse).collect()}
    assert set(got) == set(want)
    for event_type, points in want.items():
        assert got[event_type].event_counts == [n for _, n in points]
        assert got[event_type].hours == [hour for hour, _ in points]


def test_reports_from_the_stored_table(spark, warehouse, raw, workdir):
    groups = defaultdict(list)
    for r in brute.staged(raw):
        at = r["event_at"]
        keys = [("all", None)] + [("sku", r["sku"])] * (r["sku"] is not None)
        keys += [("date", f"{at:%Y-%m-%d}"), ("hour", f"{at:%Y-%m-%d %H}:00")] if at else []
        for key in keys:
            groups[key].append(r)
    want = []
    for key, rows in groups.items():
        views, adds, buys = (len({r["user_id"] for r in rows if r["event_type"] == t}) for t in ("page_view", "add_to_cart", "order_placed"))
        prices = [r["price"] for r in rows if r["event_type"] == "order_placed"]
        want.append((*key, views, adds, buys, brute.pct(adds, views), brute.pct(buys, adds), brute.pct(buys, views), len(prices), brute.money(prices) or 0.0))
    for _ in range(2):  # storing the same input again adds nothing
        report = jobs.staged_reports_from_table(spark, warehouse, target=workdir)
        assert _rows(report) == brute.normalize(want)
    assert "parse_json" not in report._jdf.queryExecution().toString()


def test_reports_from_the_stored_table_keep_little_per_user(spark, small_dir, workdir):
    report = jobs.staged_reports_from_table(spark, small_dir, target=workdir)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    per_user = [line for line in plan.splitlines() if "Aggregate [" in line and "user_id" in line.split("], [")[0]]
    assert len(per_user) == 4 and not any("sum(" in line or "price" in line for line in per_user)
    assert "Generate" not in plan  # no task holds a user once per kind of group


def test_erased_users_leave_no_variant(spark, warehouse, raw, workdir):
    kept = [
        tuple(r.values()) for r, p in zip(raw, brute.parsed(raw))
        if p["user_id"] is None or p["user_id"].strip().lower() != "usr_1000"
    ]
    remaining = jobs.erase_user_events(spark, warehouse, target=workdir)
    assert len(kept) < len(raw) and _rows(remaining) == brute.normalize(kept)
    assert spark.read.parquet(os.path.join(workdir, "erasures")).first()[0] == len(raw) - len(kept)


def test_every_topic_record_is_accounted_for(spark, warehouse, raw, workdir):
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    commits = brute.load(os.path.join(warehouse, "group_offsets.parquet"))
    positions = {r[2]: r[3] for r in brute.committed_positions(commits) if r[:2] == ("storefront-ingest-v1", "storefront.events")}
    stored = {(r["src_partition"], r["src_offset"]) for r in raw}
    outcomes, lost = defaultdict(Counter), defaultdict(list)
    for partition, offset, valid, _ in brute.validate(messages):
        position = positions.get(partition)
        outcome = (
            "stored" if (partition, offset) in stored else "pending" if position is None or offset >= position
            else "lost" if valid else "skipped"
        )
        outcomes[partition][outcome] += 1
        if outcome == "lost":
            lost[partition].append(offset)
    want = [
        (p, positions.get(p), c["stored"], c["pending"], c["lost"], c["skipped"], min(lost[p], default=None), max(lost[p], default=None))
        for p, c in outcomes.items()
    ]
    assert _rows(jobs.audit_ingest_losses(spark, warehouse, target=workdir)) == brute.normalize(want)
    assert spark.read.parquet(workdir).where("outcome = 'lost'").count() == sum(map(len, lost.values()))


def test_history_counts_each_position_once(spark, warehouse, raw):
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    lines = brute.load(os.path.join(warehouse, "event_files.parquet"))
    first = {}
    free = []
    for stored, r in zip(raw, brute.parsed(raw)):
        at = (r["src_partition"], r["src_offset"])
        if None in at:
            free.append(r)
        elif at not in first or (stored["ingested_at"], stored["event_json"]) < first[at][0]:
            first[at] = ((stored["ingested_at"], stored["event_json"]), r)
    typed = ("user_id", "session_id", "event_type", "sku", "price", "event_at")
    want = [
        ("stored", *[r[c] for c in typed], r["src_partition"], r["src_offset"], None, None)
        for r in [*free, *(r for _, r in first.values())] if _is_staged(r)
    ]
    values = {(m["src_partition"], m["src_offset"]): m["value"] for m in messages}
    for partition, offset, valid, _ in brute.validate(messages):
        if valid and (partition, offset) not in first:
            r = brute.R.parse_row(values[partition, offset])
            want.append(("topic", *[r[c] for c in typed], partition, offset, None, None))
    paths = {r["file_path"] for r in lines}
    for line in lines:
        if "/retry/" in line["file_path"] and line["file_path"].replace("/retry/", "/") in paths:
            continue
        text = line["line"].removesuffix("\r")
        text = text.removeprefix("\ufeff") if line["line_no"] == 1 else text
        if text.strip() and brute.R.reason_of(text) == "ok":
            r = brute.R.parse_row(text)
            want.append(("file", *[r[c] for c in typed], None, None, line["file_path"], line["line_no"]))
    assert {r[0] for r in want} == {"stored", "topic", "file"}
    assert _rows(jobs.unify_event_history(spark, warehouse)) == brute.normalize(want)


def test_a_lasting_store_goes_on_where_it_stopped(spark, warehouse, workdir):
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    valid = sum(r[2] for r in brute.validate(messages))
    first = jobs.ingest_to_mart(spark, warehouse, target=workdir).collect()
    assert first[0][:2] == (valid, len(messages) - valid)
    assert jobs.ingest_to_mart(spark, warehouse, target=workdir).collect() == first


def test_incremental_staging_remembers_its_mark(spark, warehouse, workdir):
    assert jobs.incremental_stage_events(spark, warehouse, target=workdir).count() > 0
    assert jobs.incremental_stage_events(spark, warehouse, target=workdir).count() == 0
