"""Values that must survive unchanged: money sums, number text, marks and far time zones."""

import os
import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from clickmill import jobs
from clickmill.functions.json import decode_payload
from clickmill.functions.math import money_sum
from clickmill.functions.time import parse_event_time
from clickmill.operators.metrics import recent_events
from clickmill.operators.validation import judge
from clickmill.plans import models

EVENT = '{"event_type": "order_placed", "user_id": "u", "session_id": "s", "sku": "a", "price": 5, "timestamp": %s}'


def exact_cents(prices):
    with localcontext() as wide:
        wide.prec = 700
        return float(sum(Decimal(repr(p)) for p in prices).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_money_sums_of_any_size_and_precision(spark):
    random.seed(3)
    groups = [
        [0.00499999999], [9.9e28] * 11, [0.005], [0.005, -1e-25], [0.1] * 10, [1e29, 0.01], [1e-30, 0.004], [2.675, 1e-19],
        *[[round(random.uniform(0, 10 ** random.randint(-3, 9)), random.randint(0, 14)) for _ in range(30)] for _ in range(60)],
        *[[random.uniform(-1, 1) * 10 ** random.randint(-15, 15) for _ in range(20)] for _ in range(60)],
    ]
    rows = [(i, p) for i, prices in enumerate(groups) for p in prices] + [(-1, None)]
    got = dict(spark.createDataFrame(rows, "g int, price double").groupBy("g").agg(money_sum(F.col("price"))).collect())
    assert got.pop(-1) is None
    for i, prices in enumerate(groups):
        want = exact_cents(prices)
        assert got[i] == want or abs(want) > 1e15 and abs(got[i] - want) < 1e-15 * abs(want), prices


def test_a_number_keeps_its_text_in_the_feed(spark):
    now = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(EVENT % t, now, 0, i) for i, t in enumerate(["1735689600.50", "1.7e9", '"2026-03-01"', "null"])]
    raw = spark.createDataFrame(rows, "event_json string, ingested_at timestamp, src_partition int, src_offset long")
    assert {r.event_time for r in recent_events(raw).collect()} == {"1735689600.50", "1.7e9", "2026-03-01", None}


def test_text_after_the_object_is_malformed_whatever_it_says(spark):
    good = EVENT % '"2026-03-01"'
    old_marker = good + ',"~clickmill:end-of-payload~"] x'
    df = spark.createDataFrame([(good,), (good + " x",), (old_marker,), (good + ',"a"]',)], "value string")
    assert [r.decoded for r in decode_payload(df).collect()] == [True, False, False, False]
    assert [r.reason for r in judge(df, "value").collect()] == ["ok"] + ["malformed_json"] * 3


def test_offsets_of_up_to_a_day(spark):
    texts = ["2026-03-01T00:00:00+19:30", "2026-03-01T00:00:00-23:59", "2026-03-01T00:00:00+24:00", "2026-03-01"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(parse_event_time(F.col("t")))).collect()
    day = int(datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp())
    assert [r[0] for r in got] == [day - 19 * 3600 - 1800, day + 23 * 3600 + 59 * 60, None, day]


def test_incremental_runs_meet_exactly_and_accept_nothing_new(spark, workdir):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(EVENT % '"2026-03-01"', start + timedelta(hours=h), 0, h) for h in range(12)]
    raw = spark.createDataFrame(rows, "event_json string, ingested_at timestamp, src_partition int, src_offset long")
    staged, mark = os.path.join(workdir, "staged"), os.path.join(workdir, "mark")
    assert models.incremental_stage_events(spark, raw.where("src_offset < 5"), staged, mark).count() == 5
    since = models.read_high_water_mark(spark, mark)
    assert since == start + timedelta(hours=4)
    assert models.incremental_stage_events(spark, raw, staged, mark, since).count() == 7
    since = models.read_high_water_mark(spark, mark)
    assert models.incremental_stage_events(spark, raw, staged, mark, since).count() == 0
    assert models.read_high_water_mark(spark, mark) == since
    none = os.path.join(workdir, "none")
    assert models.incremental_stage_events(spark, raw.limit(0), none, none + "-mark").count() == 0


def test_a_missing_table_gives_the_dashboard_an_error_row(spark, workdir):
    rows = jobs.dashboard_snapshot(spark, workdir).collect()
    assert [r.section for r in rows] == ["error"] and rows[0].error


def test_an_empty_topic_is_ingested_as_no_rows(spark, workdir):
    from clickmill.schemas import TABLE_SCHEMAS

    for name in ("event_messages", "event_files"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    assert jobs.ingest_event_stream(spark, workdir).count() == 0
    assert jobs.ingest_landed_files(spark, workdir).count() == 0
