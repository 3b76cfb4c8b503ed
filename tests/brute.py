"""Brute-force statements of the reports in plain Python, one row at a time.

These read the parquet tables with pyarrow and share no code with the Spark
jobs beyond the plain-Python rules in ``reference_rules``.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

import reference_rules as R

TYPES = R.EVENT_TYPES


def load(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        for k, v in list(r.items()):
            if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
                r[k] = v.astimezone(timezone.utc).replace(tzinfo=None)
    return rows


def parsed(raw: list[dict]) -> list[dict]:
    out = []
    for r in raw:
        row = R.parse_row(r["event_json"])
        row.update(ingested_at=r["ingested_at"], src_partition=r["src_partition"], src_offset=r["src_offset"])
        out.append(row)
    return out


def staged(raw: list[dict]) -> list[dict]:
    return [r for r in parsed(raw) if r["event_type"] in TYPES and r["price"] is not None and r["price"] > 0]


def rnd(x, places=2):
    """Half away from zero on the decimal text of a double, as Spark's round does."""
    if x is None:
        return None
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def pct(a, b):
    if a is None or b is None or b == 0:
        return None
    return rnd(a / b * 100)


def money(prices):
    vals = [p for p in prices if p is not None]
    if not vals:
        return None
    total = sum(Decimal(repr(p)) for p in vals)
    return float(total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def journey(rows, key=lambda r: ()):
    flags = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        f = flags[(key(r), r["user_id"])]
        for i, t in enumerate(TYPES):
            if r["event_type"] == t:
                f[i] = 1
    return flags


def conversion_funnel(raw):
    rows = staged(raw)
    if not rows:
        return [(None,) * 6]
    f = journey(rows)
    v, a, p = (sum(x[i] for x in f.values()) for i in range(3))
    return [(v, a, p, pct(a, v), pct(p, a), pct(p, v))]


def raw_funnel(raw):
    rows = parsed(raw)
    if not rows:
        return [(None,) * 6]
    f = journey(rows)
    v, a, p = (sum(x[i] for x in f.values()) for i in range(3))
    return [(v, a, p, pct(p, v), pct(a, v), pct(p, a))]


def user_journey(raw):
    return [(u, *f) for (_, u), f in journey(staged(raw)).items()]


def daily_funnel(raw):
    rows = [r for r in staged(raw) if r["event_at"] is not None]
    f = journey(rows, key=lambda r: r["event_at"].date())
    per_day = defaultdict(lambda: [0, 0, 0])
    for (d, _), flags in f.items():
        for i in range(3):
            per_day[d[0] if isinstance(d, tuple) else d][i] += flags[i]
    return [(d, v, a, p, pct(a, v), pct(p, a), pct(p, v)) for d, (v, a, p) in per_day.items()]


def sku_funnel(raw):
    rows = [r for r in staged(raw) if r["sku"] is not None]
    f = journey(rows, key=lambda r: r["sku"])
    per = defaultdict(lambda: [0, 0, 0])
    for (sku, _), flags in f.items():
        for i in range(3):
            per[sku][i] += flags[i]
    return [(s, v, a, p, pct(p, v)) for s, (v, a, p) in per.items()]


def session_funnel(raw):
    rows = [r for r in staged(raw) if r["session_id"] is not None]
    f = journey(rows, key=lambda r: r["session_id"])
    n = len(f)
    v, a, p = (sum(x[i] for x in f.values()) for i in range(3))
    return [(n, v, a, p, pct(a, v), pct(p, a))]


def user_order_summary(raw):
    per = defaultdict(list)
    for r in staged(raw):
        per[r["user_id"]].append(r)
    out = []
    for u, rs in per.items():
        orders = [r for r in rs if r["event_type"] == "order_placed"]
        times = [r["event_at"] for r in rs if r["event_at"] is not None]
        out.append((u, len(rs), len(orders), money([r["price"] for r in orders]) or 0.0,
                    min(times) if times else None, max(times) if times else None))
    return out


def top_active_users(raw, limit=20):
    c = Counter(r["user_id"] for r in parsed(raw) if r["user_id"] is not None)
    total = sum(c.values())
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:limit]
    return [(u, n, pct(n, total)) for u, n in ranked]


def abandoned_carts(raw):
    per = defaultdict(list)
    for r in staged(raw):
        if r["user_id"] is not None:
            per[r["user_id"]].append(r)
    out = []
    for u, rs in per.items():
        adds = [r for r in rs if r["event_type"] == "add_to_cart"]
        if adds and not any(r["event_type"] == "order_placed" for r in rs):
            times = [r["event_at"] for r in adds if r["event_at"] is not None]
            skus = sorted({r["sku"] for r in adds if r["sku"] is not None}, key=lambda s: s.encode("utf-8"))
            out.append((u, len(adds), max(times) if times else None, skus))
    return out


def time_to_first_order(raw):
    per = defaultdict(list)
    for r in staged(raw):
        if r["user_id"] is not None and r["event_at"] is not None:
            per[r["user_id"]].append(r)
    out = []
    for u, rs in per.items():
        views = [r["event_at"] for r in rs if r["event_type"] == "page_view"]
        orders = [r["event_at"] for r in rs if r["event_type"] == "order_placed"]
        if views and orders:
            fv, fo = min(views), min(orders)
            out.append((u, fv, fo, (fo - fv) / timedelta(seconds=1)))
    return out


def hourly_event_counts(raw, as_of):
    since = as_of - timedelta(hours=24)
    c = Counter((hour_of(r["event_at"]), r["event_type"]) for r in parsed(raw)
                if r["event_at"] is not None and r["event_at"] >= since)
    return [(h, t, n) for (h, t), n in c.items()]


def hourly_counts_all(raw):
    c = Counter((hour_of(r["event_at"]), r["event_type"]) for r in parsed(raw) if r["event_at"] is not None)
    return [(h, t, n) for (h, t), n in c.items()]


def sku_orders_revenue(raw):
    per = defaultdict(list)
    for r in parsed(raw):
        if r["event_type"] == "order_placed":
            per[r["sku"]].append(r["price"])
    return [(s, len(ps), money(ps)) for s, ps in per.items()]


def top_skus(raw, limit=10):
    rows = sku_orders_revenue(raw)

    def key(row):
        s, _, rev = row
        return (rev is None, -(rev or 0), s is None, (s or "").encode("utf-8"))
    return sorted(rows, key=key)[:limit]


def recent_events(raw, limit=20):
    nonnull_desc = sorted(raw, key=lambda r: tuple(
        (0, -_num(r[k])) if r[k] is not None else (1, 0) for k in ("ingested_at", "src_partition", "src_offset")))
    out = []
    for r in nonnull_desc[:limit]:
        obj = R.load_object(r["event_json"])
        p = R.parse_row(r["event_json"])
        out.append((_time_text(obj), p["event_type"], p["user_id"], p["session_id"], p["sku"], rnd(p["price"])))
    return out


def _num(v):
    if hasattr(v, "timestamp"):
        return v.replace(tzinfo=timezone.utc).timestamp()
    return v


def _time_text(obj):
    if obj is None or obj.get("timestamp") is None:
        return None
    v = obj["timestamp"]
    if isinstance(v, str):
        return v
    import json
    return json.dumps(v)


def daily_sales_summary(raw):
    per = defaultdict(list)
    for r in staged(raw):
        if r["event_type"] == "order_placed" and r["event_at"] is not None:
            per[r["event_at"].date()].append(r)
    return [(d, len(rs), len({r["user_id"] for r in rs}), money([r["price"] for r in rs])) for d, rs in per.items()]


def hourly_revenue(raw):
    per = defaultdict(list)
    for r in staged(raw):
        if r["event_type"] == "order_placed" and r["event_at"] is not None:
            per[hour_of(r["event_at"])].append(r["price"])
    return [(h, len(ps), money(ps)) for h, ps in per.items()]


def sku_price_changes(raw):
    per = defaultdict(list)
    for r in staged(raw):
        if r["sku"] is not None:
            per[(r["sku"], r["price"])].append(r["event_at"])
    out = []
    for (s, p), ts in per.items():
        t = [x for x in ts if x is not None]
        out.append((s, p, len(ts), min(t) if t else None, max(t) if t else None))
    return out


def future_dated_events(raw):
    out = []
    for r in parsed(raw):
        if r["event_at"] is not None and r["event_at"] > r["ingested_at"]:
            out.append((r["src_partition"], r["src_offset"], r["user_id"], r["event_type"], r["event_at"],
                        r["ingested_at"], (r["event_at"] - r["ingested_at"]) / timedelta(seconds=1)))
    return out


def dq_not_null(raw):
    rows = staged(raw)
    out = [("stg_events", c, sum(1 for r in rows if r[c] is None))
           for c in ("user_id", "session_id", "event_type", "sku", "price", "event_at")]
    mart = conversion_funnel(raw)[0]
    names = ("total_visitors", "total_adds", "total_purchases", "overall_conversion_pct")
    idx = (0, 1, 2, 5)
    out += [("fct_conversion_funnel", n, int(mart[i] is None)) for n, i in zip(names, idx)]
    return out


def dq_accepted_values(raw):
    c = Counter(r["event_type"] for r in parsed(raw) if r["event_type"] is not None and r["event_type"] not in TYPES)
    return list(c.items())


def suspect_key_variants(raw):
    out = []
    rows = parsed(raw)
    for field in ("user_id", "sku"):
        c = Counter(r[field] for r in rows if r[field] is not None)
        groups = defaultdict(set)
        for v in c:
            groups[v.strip().lower()].add(v)
        for norm, vs in groups.items():
            if len(vs) >= 2:
                out += [(field, norm, v, c[v]) for v in vs]
    return out


def replay_duplicates(raw):
    per = defaultdict(list)
    for r in raw:
        if r["src_partition"] is not None and r["src_offset"] is not None:
            per[(r["src_partition"], r["src_offset"])].append(r)
    return [(p, o, len(rs), min(r["ingested_at"] for r in rs), max(r["ingested_at"] for r in rs),
             len({r["event_json"] for r in rs})) for (p, o), rs in per.items() if len(rs) >= 2]


def offset_coverage(raw):
    per = defaultdict(list)
    for r in raw:
        if r["src_partition"] is not None and r["src_offset"] is not None:
            per[r["src_partition"]].append(r["src_offset"])
    return [(p, min(o), max(o), len(set(o)), max(o) - min(o) + 1 - len(set(o)), len(o)) for p, o in per.items()]


def committed_positions(commits):
    per = defaultdict(list)
    for c in commits:
        per[(c["group_id"], c["topic"], c["src_partition"])].append(c)
    out = []
    for k, cs in per.items():
        best = max(cs, key=lambda c: (c["committed_at"], c["committed_offset"]))
        out.append((*k, best["committed_offset"], best["committed_at"], best["commit_metadata"], len(cs)))
    return out


def consumer_lag(commits, messages, topic="storefront.events"):
    pos = {(g, p): off for g, t, p, off, *_ in committed_positions(commits) if t == topic}
    groups = {g for g, _ in pos}
    bounds = defaultdict(list)
    for m in messages:
        bounds[m["src_partition"]].append(m["src_offset"])
    out = []
    for g in groups:
        for p, offs in bounds.items():
            start, end = min(offs), max(offs) + 1
            position = pos.get((g, p))
            lag = end - position if position is not None else end - start
            out.append((g, p, position, start, end, lag, position is not None and position < start))
    return out


def duplicate_payloads(messages):
    per = defaultdict(list)
    for m in messages:
        if m["value"] is not None:
            per[m["value"]].append(m["published_at"])
    return [(v, len(ts), min(ts), max(ts)) for v, ts in per.items() if len(ts) >= 2]


def extra_key_inventory(messages):
    per = defaultdict(list)
    for m in messages:
        obj = R.load_object(m["value"])
        if obj is None:
            continue
        for k in set(_raw_keys(m["value"])) - set(R.REQUIRED):
            per[k].append(m["published_at"])
    return [(k, len(ts), min(ts), max(ts)) for k, ts in per.items()]


class _Pairs(list):
    pass


def _raw_keys(text):
    """Top-level key names of a JSON object, repeats included."""
    import json
    top = json.loads(text.strip(" \t\n\r"), object_pairs_hook=_Pairs)
    return [k for k, _ in top]


def validate(messages):
    return [(m["src_partition"], m["src_offset"], R.reason_of(m["value"]) == "ok", R.reason_of(m["value"]))
            for m in messages]


def ingest_latency_by_hour(raw):
    per = defaultdict(list)
    for r in parsed(raw):
        if r["src_partition"] is not None and r["event_at"] is not None:
            lat = (r["ingested_at"] - r["event_at"]) / timedelta(microseconds=1)
            per[hour_of(r["ingested_at"])].append(lat)
    return [(h, len(ls), sum(ls) / len(ls) / 1e6, max(ls) / 1e6, sum(1 for x in ls if x < 0))
            for h, ls in per.items()]


def late_arrivals(messages, lateness=timedelta(hours=1)):
    per = defaultdict(list)
    for m in messages:
        if R.reason_of(m["value"]) != "ok":
            continue
        obj = R.load_object(m["value"])
        ts = R.event_time(obj.get("timestamp"))
        if ts is None:
            continue
        per[ts.date()].append(m["published_at"] - ts)
    return [(d, len(ds), sum(1 for x in ds if x > lateness), max(ds) / timedelta(seconds=1))
            for d, ds in per.items()]


def landed_file_inventory(lines):
    per = defaultdict(list)
    for ln in lines:
        per[ln["file_path"]].append(ln)
    out = []
    for f, ls in per.items():
        blank = acc = rej = 0
        for ln in ls:
            text = ln["line"][:-1] if ln["line"].endswith("\r") else ln["line"]
            if ln["line_no"] == 1 and text.startswith("﻿"):
                text = text[1:]
            if text.strip() == "":
                blank += 1
            elif R.reason_of(text) == "ok":
                acc += 1
            else:
                rej += 1
        out.append((f, len(ls), blank, acc, rej, max(ln["modified_at"] for ln in ls), "/retry/" in f))
    return out


def normalize(rows, places=6):
    """Rows made comparable: floats rounded, NaN kept, lists as tuples; sorted."""
    def norm(v):
        if isinstance(v, float):
            return ("nan",) if math.isnan(v) else round(v, places)
        if isinstance(v, list):
            return tuple(v)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def reject_rate_by_hour(messages):
    per = defaultdict(lambda: [0, 0])
    for m in messages:
        h = hour_of(m["published_at"])
        per[h][0] += 1
        per[h][1] += R.reason_of(m["value"]) != "ok"
    return [(h, n, bad, pct(bad, n)) for h, (n, bad) in per.items()]


def ingest_outages(raw, min_gap=timedelta(hours=1)):
    per = defaultdict(list)
    for r in raw:
        if r["src_partition"] is not None:
            per[r["src_partition"]].append(r["ingested_at"])
    out = []
    for p, times in per.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if b - a > min_gap:
                out.append((p, a, b, (b - a) / timedelta(seconds=1)))
    return out
