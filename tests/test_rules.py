"""Validation and parsing rules on hand-written payloads, including broken ones."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import reference_rules as R
from clickmill.functions.time import parse_event_time
from clickmill.operators import staging, validation
from clickmill.schemas import RAW_EVENTS

# A made-up base event; each case below changes it.
BASE = {
    "event_type": "page_view", "user_id": "usr_1001", "session_id": "a1b2c3d4",
    "sku": "SKU-10", "price": 19.99, "timestamp": "2024-01-02T10:00:00.123456+00:00",
}


def _event(set_=None, remove=()):
    e = dict(BASE)
    e.update(set_ or {})
    for k in remove:
        e.pop(k)
    return json.dumps(e)


# Made-up payloads, many deliberately broken, with the reason each must get.
CASES = [
    (_event(), "ok"),
    (_event({"coupon": "X"}), "ok"),
    (_event({"price": "12.5"}), "ok"),
    (_event({"price": "1e2"}), "ok"),
    (_event({"user_id": None}), "ok"),
    (_event({"timestamp": "nope"}), "ok"),
    (_event(remove=["sku"]), "missing_fields"),
    (_event({"event_type": "refund", "price": -5}, remove=["sku"]), "missing_fields"),
    (_event({"event_type": "refund"}), "unknown_event_type"),
    (_event({"event_type": "Page_View"}), "unknown_event_type"),
    (_event({"event_type": "page_view "}), "unknown_event_type"),
    (_event({"event_type": "page_view​"}), "unknown_event_type"),
    (_event({"event_type": None}), "unknown_event_type"),
    (_event({"event_type": ["page_view"]}), "unknown_event_type"),
    (_event({"price": 0}), "non_positive_price"),
    (_event({"price": -5}), "non_positive_price"),
    (_event({"price": "abc"}), "invalid_price"),
    (_event({"price": None}), "invalid_price"),
    (_event({"price": "1d"}), "invalid_price"),
    (_event({"price": "NaN"}), "invalid_price"),
    (_event({"price": "inf"}), "invalid_price"),
    (_event({"price": True}), "invalid_price"),
    (_event({"price": "1_000"}), "invalid_price"),
    (_event({"price": " 19.99 "}), "invalid_price"),
    (_event({"price": "12,50"}), "invalid_price"),
    (_event({"price": ""}), "invalid_price"),
    (_event({"price": 1e12}), "invalid_price"),
    (_event({"price": -2e12}), "invalid_price"),
    (_event().replace('"price": 19.99', '"price": NaN'), "malformed_json"),
    ('{"event_type": "page_view", "event_type": "refund", "user_id": "u", "session_id": "s", '
     '"sku": "k", "price": 1, "timestamp": "t"}', "unknown_event_type"),
    ('{"event_type": "refund", "event_type": "page_view", "user_id": "u", "session_id": "s", '
     '"sku": "k", "price": 1, "timestamp": "t"}', "ok"),
    ("  " + _event() + "\n", "ok"),
    ("﻿" + _event(), "malformed_json"),
    (_event() + " trailing", "malformed_json"),
    (_event() + _event(), "malformed_json"),
    (_event() + ",5", "malformed_json"),
    (_event()[:40], "malformed_json"),
    (_event().replace('"', "'"), "malformed_json"),
    ("[1]", "malformed_json"),
    ("null", "malformed_json"),
    ("7", "malformed_json"),
    ('"page_view"', "malformed_json"),
    ("[]", "malformed_json"),
    ("{}", "missing_fields"),
    ("true", "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
]


def test_reason_codes(spark):
    rows = [(0, i, None, payload) for i, (payload, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "src_partition int, src_offset bigint, published_at timestamp, value string")
    got = {r.src_offset: r.reason for r in validation.validate_events(messages).collect()}
    for i, (payload, expected) in enumerate(CASES):
        assert got[i] == expected, (payload, got[i])
        assert R.reason_of(payload) == expected, payload


def test_quarantine_detail(spark):
    rows = [(0, i, None, payload) for i, (payload, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "src_partition int, src_offset bigint, published_at timestamp, value string")
    rejects = {r.src_offset: r for r in validation.quarantine_rejects(messages).collect()}
    assert rejects[6].detail == "sku"
    assert "refund" in rejects[8].detail
    assert "abc" in rejects[16].detail
    assert "-5" in rejects[15].detail
    assert all(r.payload == CASES[r.src_offset][0] for r in rejects.values())
    assert len(rejects) == sum(1 for _, reason in CASES if reason != "ok")


TIMES = [
    ("2024-01-02", datetime(2024, 1, 2)),
    ("2024-01-02T10:00:00", datetime(2024, 1, 2, 10)),
    ("2024-01-02 10:00:00", datetime(2024, 1, 2, 10)),
    ("2024-01-02T10:00:00Z", datetime(2024, 1, 2, 10)),
    ("2024-01-02T10:00:00.5+00:00", datetime(2024, 1, 2, 10, 0, 0, 500000)),
    ("2024-01-02T10:00:00.123456+02:00", datetime(2024, 1, 2, 8, 0, 0, 123456)),
    ("2024-01-02T01:00:00-03:30", datetime(2024, 1, 2, 4, 30)),
    ("2024-02-30", None),
    ("2024-01-02T25:00:00", None),
    ("2024-01-02T10:00:00.1234567", None),
    ("2024-01-02t10:00:00", None),
    ("2024-01-02  10:00:00", None),
    ("1704189600000", None),
    ("", None),
    ("nope", None),
    ("2024-01-02T10:00:00\n", None),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    assert got == [expected for _, expected in TIMES]
    assert [R.event_time(t) for t, _ in TIMES] == [expected for _, expected in TIMES]


@pytest.mark.parametrize("payload", [p for p, _ in CASES if p is not None])
def test_parse_matches_plain_python(spark, payload):
    raw = spark.createDataFrame([(payload, datetime(2024, 1, 3), 0, 1)], "event_json string, ingested_at timestamp, src_partition int, src_offset bigint")
    row = staging.parse_raw_events(raw).collect()[0].asDict()
    expected = R.parse_row(payload)
    for key, value in expected.items():
        assert row[key] == value, (key, payload)


def test_encode_round_trip(spark):
    payloads = [p for p, _ in CASES if p is not None] + [
        _event({"timestamp": 1704189600000}), _event({"user_id": "Usr é ☃"}),
    ]
    raw = spark.createDataFrame([(p, datetime(2024, 1, 3), 0, i) for i, p in enumerate(payloads)],
                                "event_json string, ingested_at timestamp, src_partition int, src_offset bigint")
    wire = staging.encode_events(raw)
    again = staging.parse_raw_events(
        wire.select(F.col("wire").alias("event_json"), F.lit(datetime(2024, 1, 3)).alias("ingested_at"),
                    "src_partition", "src_offset")
    )
    first = {r.src_offset: r for r in staging.parse_raw_events(raw).collect()}
    for r in again.collect():
        a, b = r.asDict(), first[r.src_offset].asDict()
        for key in ("user_id", "session_id", "event_type", "sku", "price", "event_at"):
            assert a[key] == b[key], (key, payloads[r.src_offset])
    for r in wire.collect():
        obj = json.loads(r.wire)
        assert sorted(obj) == sorted(R.REQUIRED)


def test_iso_utc_text(spark):
    from clickmill.functions.time import iso_utc
    df = spark.createDataFrame([(datetime(2024, 1, 2, 10, 0, 0, 5),)], "ts timestamp")
    assert df.select(iso_utc(F.col("ts"))).collect()[0][0] == "2024-01-02T10:00:00.000005+00:00"


def test_create_table_once(spark, workdir):
    import os
    from clickmill.sources.tables import create_table
    path = os.path.join(workdir, "raw")
    assert create_table(spark, path, "raw_events").count() == 0
    spark.createDataFrame([("{}", datetime(2024, 1, 1), 0, 1)], create_table(spark, path, "raw_events").schema) \
        .write.mode("append").parquet(path)
    assert create_table(spark, path, "raw_events").count() == 1


def test_stored_payload_keeps_last_value_of_a_repeated_key(spark):
    from clickmill.plans.raw_table import accepted_records
    # Made-up payloads: one repeats event_type, one is sent with outer spaces.
    repeated = ('{"event_type": "refund", "user_id": "u", "session_id": "s", "sku": "k", '
                '"price": 1.50, "timestamp": "t", "event_type": "page_view"}')
    spaced = "  " + _event({"price": 12.50}) + "\n"
    records = spark.createDataFrame([(0, 1, None, repeated), (0, 2, None, spaced)],
                                    "src_partition int, src_offset bigint, published_at timestamp, value string")
    stored = {r.src_offset: r.event_json for r in accepted_records(records, F.current_timestamp()).collect()}
    first = json.loads(stored[1], object_pairs_hook=lambda pairs: pairs)
    assert [k for k, _ in first].count("event_type") == 1
    assert dict(first)["event_type"] == "page_view" and dict(first)["price"] == 1.5
    assert stored[2] == spaced.strip()


def test_numeric_times_are_encoded_as_their_text(spark):
    # Made-up event with a time in milliseconds.
    rows = [('{"event_type": "page_view", "user_id": "u", "timestamp": 1772323200000}', None, 0, 1)]
    raw = spark.createDataFrame(rows, RAW_EVENTS)
    wire = staging.encode_events(raw).first().wire
    assert json.loads(wire)["timestamp"] == "1772323200000"
    again = spark.createDataFrame([(wire, None, 0, 1)], RAW_EVENTS)
    assert staging.parse_raw_events(again).collect() == staging.parse_raw_events(raw).collect()
