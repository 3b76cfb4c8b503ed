"""Generated payloads: Spark's decoding and judging agree with the plain-Python rules."""

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import reference_rules as R
from clickmill.operators import staging, validation

KEYS = st.sampled_from(list(R.REQUIRED) + ["coupon", "cart", "Event_Type", "price ", "utm_source"])

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-10**15, max_value=10**15),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=12),
    st.sampled_from(["page_view", "add_to_cart", "order_placed", "PAGE_VIEW", "page_view ",
                     "12.5", " 19.99 ", "1e3", "1E-2", ".5", "5.", "-3", "+4", "NaN", "inf", "1_000",
                     "1d", "12,50", "", "2026-03-01T10:00:00Z", "2026-03-01 10:00:00.5+02:00",
                     "2026-03-01", "2026-02-30", "1711929600000"]),
)
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3)
                      | st.dictionaries(st.text(max_size=5), inner, max_size=3), max_leaves=4)


@st.composite
def payloads(draw):
    pairs = draw(st.lists(st.tuples(KEYS, VALUES), max_size=9))
    if draw(st.booleans()):
        # Usually start from a complete event so the later rules are reached.
        base = [(k, draw(SCALARS)) for k in R.REQUIRED]
        pairs = base + pairs
    sep = draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")]))
    body = "{" + sep[0].join(json.dumps(k) + sep[1] + json.dumps(v, ensure_ascii=draw(st.booleans()))
                             for k, v in pairs) + "}"
    damage = draw(st.sampled_from(["none", "none", "none", "space", "trail", "cut", "bom", "quote"]))
    if damage == "space":
        body = draw(st.sampled_from([" ", "\n", "\t", "\r\n"])) + body + draw(st.sampled_from(["", " ", "\n"]))
    elif damage == "trail":
        body += draw(st.sampled_from([" x", "}", "{}", ",1", "]"]))
    elif damage == "cut":
        body = body[: draw(st.integers(min_value=0, max_value=max(len(body) - 1, 0)))]
    elif damage == "bom":
        body = "﻿" + body
    elif damage == "quote":
        body = body.replace('"', "'")
    return body


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=40, max_size=40))
def test_generated_payloads_match_plain_rules(spark, batch):
    # Made-up payloads, many deliberately malformed.
    messages = spark.createDataFrame(
        [(0, i, None, p) for i, p in enumerate(batch)],
        "src_partition int, src_offset bigint, published_at timestamp, value string",
    )
    got = {r.src_offset: r.reason for r in validation.validate_events(messages).collect()}
    for i, p in enumerate(batch):
        assert got[i] == R.reason_of(p), p

    raw = spark.createDataFrame(
        [(p, datetime(2026, 3, 2), 0, i) for i, p in enumerate(batch)],
        "event_json string, ingested_at timestamp, src_partition int, src_offset bigint",
    )
    parsed = {r.src_offset: r.asDict() for r in staging.parse_raw_events(raw).collect()}
    for i, p in enumerate(batch):
        expected = R.parse_row(p)
        for key, value in expected.items():
            assert parsed[i][key] == value, (key, p)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=50, max_size=50),
    st.lists(st.lists(st.decimals(min_value="0.01", max_value="99999.99", places=2), max_size=30),
             min_size=20, max_size=20),
)
def test_rates_and_money_sums(spark, pairs, groups):
    from pyspark.sql import functions as F

    import brute
    from clickmill.functions.math import money_sum, pct

    ratio = spark.createDataFrame(pairs, "a long, b long").select(pct(F.col("a"), F.col("b")).alias("r"))
    assert [r.r for r in ratio.collect()] == [brute.pct(a, b) for a, b in pairs]

    rows = [(g, float(p)) for g, prices in enumerate(groups) for p in prices]
    sums = spark.createDataFrame(rows, "g int, price double").groupBy("g").agg(money_sum(F.col("price")).alias("s"))
    got = {r.g: r.s for r in sums.collect()}
    for g, prices in enumerate(groups):
        if prices:
            assert got[g] == float(sum(prices)), (g, prices)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(
    st.tuples(
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 60), st.integers(0, 60), st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00", "+25:00"]), st.sampled_from(["T", " ", "t"]),
        st.booleans(),
    ), min_size=60, max_size=60))
def test_event_times_match_plain_rules(spark, parts):
    from pyspark.sql import functions as F

    from clickmill.functions.time import parse_event_time
    texts = []
    for y, mo, d, h, mi, s, frac, zone, sep, date_only in parts:
        text = f"{y:04d}-{mo:02d}-{d:02d}"
        if not date_only:
            text += f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"
        texts.append(text)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    assert got == [R.event_time(t) for t in texts]
