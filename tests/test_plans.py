"""Physical plan checks: scans are pruned, payloads are parsed once, nothing runs in Python."""

from clickmill import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_evaluation(spark, small_dir):
    for name in ("conversion_funnel", "raw_funnel", "validate_events", "top_skus", "recent_events",
                 "sku_funnel", "daily_sales_summary", "suspect_key_variants", "consumer_lag"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_payload_parsed_once(spark, small_dir):
    for name in ("conversion_funnel", "stage_events", "hourly_revenue", "validate_events"):
        plan = _optimized(getattr(jobs, name)(spark, small_dir))
        assert plan.count("parseJson") == 1, name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.conversion_funnel(spark, small_dir))
    assert "ReadSchema: struct<event_json:string>" in plan or "struct<event_json:string>" in plan
    plan = _plan(jobs.offset_coverage(spark, small_dir))
    assert "event_json" not in plan


def test_top_k_is_planned_as_take_ordered(spark, small_dir):
    for name in ("top_skus", "recent_events", "top_active_users"):
        assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, small_dir)), name


def test_recent_feed_parses_only_the_top_rows(spark, small_dir):
    plan = _optimized(jobs.recent_events(spark, small_dir))
    # The parse sits above the limit.
    assert plan.index("parseJson") < plan.index("GlobalLimit")


def test_a_stored_key_set_is_broadcast_only_when_small(spark):
    from clickmill.session import stored
    rows = spark.range(1000).selectExpr("id % 100 as k", "id")
    keys = stored(spark.range(0, 100, 7).selectExpr("id as k"), "keys")
    assert "BroadcastHashJoin" in _plan(rows.join(keys, ["k"], "left_anti"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        assert "BroadcastHashJoin" not in _plan(rows.join(keys, ["k"], "left_anti"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_data_tests_and_audits_read_each_payload_once(spark, small_dir):
    for name in ("dq_not_null", "extra_key_inventory", "abandoned_carts"):
        df = getattr(jobs, name)(spark, small_dir)
        assert _optimized(df).count("parseJson") == 1, name
        assert _plan(df).count("FileScan") == 1, name
    # The repeated positions are stored, then read for the report and for its payloads.
    plan = _plan(jobs.replay_duplicates(spark, small_dir))
    assert plan.count("raw_events.parquet") == 1


def test_aggregates_combine_map_side(spark, small_dir):
    # A user holding a third of all rows is reduced to one row per task
    # before any shuffle: every aggregate keyed by user runs a partial step.
    for name in ("conversion_funnel", "raw_funnel", "user_order_summary", "abandoned_carts",
                 "time_to_first_order", "top_active_users", "daily_funnel", "sku_funnel"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "partial_" in plan, name
        assert "ObjectHashAggregate" in plan or "HashAggregate" in plan, name


def test_hot_user_funnel_matches_brute_force(spark):
    import json
    from datetime import datetime

    from clickmill.operators import funnel, staging
    # Made-up events: one account sends a third of all rows.
    rows = []
    for i in range(3000):
        user = "usr_hot" if i % 3 == 0 else f"usr_{i % 97}"
        kind = ("page_view", "add_to_cart", "order_placed")[i % 7 % 3]
        payload = {"event_type": kind, "user_id": user, "session_id": "s", "sku": f"SKU-{i % 11}",
                   "price": 5.0, "timestamp": "2026-03-01T00:00:00Z"}
        rows.append((json.dumps(payload), datetime(2026, 3, 2), 0, i))
    raw = spark.createDataFrame(rows, "event_json string, ingested_at timestamp, src_partition int, src_offset bigint")
    users = {}
    for payload, *_ in rows:
        e = json.loads(payload)
        users.setdefault(e["user_id"], set()).add(e["event_type"])
    expected = tuple(sum(t in kinds for kinds in users.values())
                     for t in ("page_view", "add_to_cart", "order_placed"))
    got = funnel.conversion_funnel(staging.stage_events(raw.repartition(8))).collect()[0]
    assert (got.total_visitors, got.total_adds, got.total_purchases) == expected
