"""Runnable jobs: one function per report or pipeline step, taking (spark, warehouse).

``warehouse`` is the folder holding the stored tables (``raw_events``,
``event_messages``, ``event_files``, ``group_offsets``, each as
``<name>.parquet``). Every job returns a DataFrame; jobs that write tables or
keep streaming state put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote. With ``target``, a
lasting folder, the next run goes on where the last one stopped.

Run one from the command line::

    python -m clickmill.jobs conversion_funnel /data/warehouse --show 20
    python -m clickmill.jobs hourly_event_counts /data/warehouse --as-of 2026-03-20T12:00:00+00:00
    python -m clickmill.jobs ingest_to_mart /data/warehouse --target /data/store --brokers host:9092 --every "1 minute"
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickmill import session
from clickmill.operators import files as landed
from clickmill.operators import (
    buyers, credit, customers, funnel, latency, metrics, offsets, quality, staging, validation, visits,
)
from clickmill.plans import dashboard, event_store, flow, history, ingest, models, raw_table, typed_reports
from clickmill.schemas import INGEST_GROUP
from clickmill.sources import kafka
from clickmill.sources.tables import read_table, stream_table
from clickmill.streaming import ingest as stream_ingest
from clickmill.streaming import follow_ups, live, mart


def _read(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, warehouse, name)


def _parsed(spark, warehouse, *columns: str) -> DataFrame:
    """Typed raw events; only the named columns are decoded (all when none are named)."""
    return staging.parse_raw_events(_read(spark, warehouse, "raw_events"), columns=columns or None)


def _staged(spark, warehouse, *columns: str) -> DataFrame:
    """Staged events; only the named columns are decoded (all when none are named)."""
    return staging.stage_events(_read(spark, warehouse, "raw_events"), columns=columns or None)


def _typed_once(spark, warehouse, *columns: str) -> DataFrame:
    """Staged events stored with the named columns, for reports that read them several times."""
    return session.stored(_staged(spark, warehouse, *columns).select(*columns), "typed_events")


def _records(spark, warehouse, brokers: str | None) -> DataFrame:
    """Topic records as a stream: from ``brokers``, or else from the stored table."""
    session.configure(spark)
    return kafka.read_event_stream(spark, brokers) if brokers else stream_table(spark, warehouse, "event_messages")


# Typed events and staging


def parse_raw_events(spark, warehouse):
    """Every stored raw event as typed columns, without filtering."""
    return _parsed(spark, warehouse)


def stage_events(spark, warehouse):
    """The staging model: known event types with a positive price."""
    return _staged(spark, warehouse)


def decode_events(spark, warehouse):
    """Every topic record decoded into typed fields, failures kept."""
    return staging.decode_events(_read(spark, warehouse, "event_messages"))


def encode_events(spark, warehouse):
    """Stored events serialised back to the six-key wire form."""
    return staging.encode_events(_read(spark, warehouse, "raw_events"))


# Validation of topic records


def validate_events(spark, warehouse):
    """Reason code for every topic record."""
    return validation.validate_events(_read(spark, warehouse, "event_messages"))


def quarantine_rejects(spark, warehouse):
    """Rejected topic records with reason and detail, written as the quarantine table."""
    messages = _read(spark, warehouse, "event_messages")
    return ingest.write_quarantine(messages, session.scratch_path(spark, "quarantine"))


def ingest_counts(spark, warehouse):
    """Stored and skipped topic records."""
    return validation.ingest_counts(_read(spark, warehouse, "event_messages"))


def reject_reason_counts(spark, warehouse):
    """Topic records per partition and reason."""
    return validation.reject_reason_counts(_read(spark, warehouse, "event_messages"))


def reject_rate_by_hour(spark, warehouse):
    """Records, rejects and reject share per publish hour."""
    return validation.reject_rate_by_hour(_read(spark, warehouse, "event_messages"))


def late_arrivals(spark, warehouse):
    """Accepted topic events published more than an hour after their event time, per date."""
    return latency.late_arrivals(_read(spark, warehouse, "event_messages"))


# Funnels


def user_journey(spark, warehouse):
    """Steps each user ever took, over staged events."""
    return funnel.user_journey(_staged(spark, warehouse, "user_id", "event_type").select("user_id", "event_type"))


def conversion_funnel(spark, warehouse):
    """The funnel mart over staged events."""
    return funnel.conversion_funnel(_staged(spark, warehouse, "user_id", "event_type"))


def raw_funnel(spark, warehouse):
    """The dashboard funnel over every stored row."""
    return funnel.raw_funnel(_parsed(spark, warehouse, "user_id", "event_type"))


def funnel_stages(spark, warehouse):
    """The dashboard funnel as three rows with share of the first step."""
    return funnel.funnel_stages(funnel.raw_funnel(_parsed(spark, warehouse, "user_id", "event_type")))


def kpi_summary(spark, warehouse):
    """Headline numbers: stored events, users per step and rates."""
    return funnel.kpi_summary(_parsed(spark, warehouse, "user_id", "event_type"))


def kpi_display(spark, warehouse):
    """Headline numbers as display text."""
    return funnel.kpi_display(funnel.kpi_summary(_parsed(spark, warehouse, "user_id", "event_type")))


def has_data(spark, warehouse):
    """Whether any visitor is stored."""
    return funnel.has_data(funnel.raw_funnel(_parsed(spark, warehouse, "user_id", "event_type")))


def daily_funnel(spark, warehouse):
    """The funnel per UTC event date."""
    return funnel.daily_funnel(_staged(spark, warehouse, "user_id", "event_type", "event_at"))


def sku_funnel(spark, warehouse):
    """Viewers, adders and buyers per SKU."""
    return funnel.sku_funnel(_staged(spark, warehouse, "sku", "user_id", "event_type"))


def session_funnel(spark, warehouse):
    """The funnel over browsing sessions."""
    return funnel.session_funnel(_staged(spark, warehouse, "session_id", "user_id", "event_type"))


def approx_funnel_users(spark, warehouse):
    """Approximate distinct users per funnel step."""
    return funnel.approx_funnel_users(_staged(spark, warehouse, "user_id", "event_type"))


# Dashboard and report metrics


def hourly_event_counts(spark, warehouse, as_of=None):
    """Events per hour and type over the 24 hours before ``as_of`` (default: now)."""
    return metrics.hourly_event_counts(_parsed(spark, warehouse, "event_at", "event_type"), as_of)


def hourly_series(spark, warehouse, as_of="2026-03-19 12:30:00"):
    """The hourly counts up to ``as_of`` as one ordered line per event type."""
    return metrics.hourly_series(hourly_event_counts(spark, warehouse, as_of))


def sku_orders_revenue(spark, warehouse):
    """Order events and revenue per SKU over every stored row."""
    return metrics.sku_orders_revenue(_parsed(spark, warehouse, "sku", "price", "event_type"))


def top_skus(spark, warehouse):
    """The ten SKUs with the highest revenue."""
    return metrics.top_skus(metrics.sku_orders_revenue(_parsed(spark, warehouse, "sku", "price", "event_type")))


def top_skus_display(spark, warehouse):
    """The top-SKU table as display text."""
    parsed = _parsed(spark, warehouse, "sku", "price", "event_type")
    return metrics.top_skus_display(metrics.top_skus(metrics.sku_orders_revenue(parsed)))


def recent_events(spark, warehouse):
    """The 20 most recently stored events."""
    return metrics.recent_events(_read(spark, warehouse, "raw_events"))


def total_events(spark, warehouse):
    """All stored rows."""
    return metrics.total_events(_read(spark, warehouse, "raw_events"))


def daily_sales_summary(spark, warehouse):
    """Orders, buyers and revenue per event date."""
    return metrics.daily_sales_summary(_staged(spark, warehouse, "event_type", "event_at", "user_id", "price"))


def hourly_revenue(spark, warehouse):
    """Orders and revenue per event hour."""
    return metrics.hourly_revenue(_staged(spark, warehouse, "event_type", "event_at", "price"))


def user_order_summary(spark, warehouse):
    """Per user: events, orders, revenue and first/last event time."""
    return metrics.user_order_summary(_staged(spark, warehouse, "user_id", "event_type", "price", "event_at"))


def top_active_users(spark, warehouse):
    """The 20 users with the most stored rows."""
    return metrics.top_active_users(_parsed(spark, warehouse, "user_id"))


def abandoned_carts(spark, warehouse):
    """Users who added to cart but never ordered."""
    return metrics.abandoned_carts(_staged(spark, warehouse, "user_id", "event_type", "event_at", "sku"))


def time_to_first_order(spark, warehouse):
    """Per buyer, first page view to first order."""
    return metrics.time_to_first_order(_staged(spark, warehouse, "user_id", "event_type", "event_at"))


def approx_popular_skus(spark, warehouse):
    """SKUs holding at least 1% of staged page views."""
    return metrics.popular_skus(_staged(spark, warehouse, "event_type", "sku"))


def sku_price_changes(spark, warehouse):
    """Every price each SKU was seen at, with its time span."""
    return metrics.sku_price_changes(_staged(spark, warehouse, "sku", "price", "event_at"))


def future_dated_events(spark, warehouse):
    """Stored events dated after the time they were stored."""
    return metrics.future_dated_events(_parsed(spark, warehouse, "src_partition", "src_offset", "user_id", "event_type", "event_at", "ingested_at"))


def broken_sessions(spark, warehouse):
    """Sessions that lack a step, or change SKU or price."""
    return customers.broken_sessions(_staged(spark, warehouse, "user_id", "session_id", "event_type", "sku", "price"))


def cohort_retention(spark, warehouse):
    """Share of the users first seen on a date who are active on each later day."""
    return customers.cohort_retention(_staged(spark, warehouse, "user_id", "event_at"))


def bought_together(spark, warehouse):
    """SKUs that the same users ordered, with their lift."""
    return customers.bought_together(_staged(spark, warehouse, "user_id", "event_type", "sku"))


def campaign_revenue(spark, warehouse):
    """Orders and revenue per campaign source that last brought the customer."""
    return customers.campaign_revenue(staging.stage_with_payload(_read(spark, warehouse, "raw_events")))


def campaign_credit(spark, warehouse):
    """Buyers shared among all campaign sources on their way, by what would be lost without each."""
    return credit.campaign_credit(staging.stage_with_payload(_read(spark, warehouse, "raw_events")))


def customer_scores(spark, warehouse):
    """Buyers scored from 1 to 5 by how recently, how often and for how much they ordered."""
    return buyers.customer_scores(_staged(spark, warehouse, "user_id", "event_type", "price", "event_at"))


def recommend_skus(spark, warehouse):
    """Five SKUs for each buyer that buyers of the same products ordered most."""
    return buyers.recommend_skus(_staged(spark, warehouse, "user_id", "event_type", "sku"))


def ordered_funnel(spark, warehouse):
    """Viewers per date who went on to add and then to order within 24 hours."""
    return visits.ordered_funnel(_typed_once(spark, warehouse, "user_id", "event_type", "event_at"))


def user_visits(spark, warehouse):
    """Whole visits of each user, told apart by pauses of more than 30 minutes."""
    return visits.user_visits(
        _typed_once(spark, warehouse, "user_id", "session_id", "event_type", "sku", "price", "event_at")
    )


def order_list_prices(spark, warehouse):
    """Every order beside its SKU's list price on that date."""
    return visits.order_list_prices(
        _typed_once(spark, warehouse, "user_id", "session_id", "event_type", "sku", "price", "event_at")
    )


def unusual_hours(spark, warehouse):
    """Every hour's events, and whether they are far from usual for that hour of the week."""
    return metrics.unusual_hours(unify_event_history(spark, warehouse))


def dashboard_snapshot(spark, warehouse, as_of=None):
    """The dashboard's five results from one consistent read, as (section, item, error) rows."""
    try:
        raw = _read(spark, warehouse, "raw_events")
    except AnalysisException as missing:
        return dashboard.Snapshot(error=str(missing).splitlines()[0]).as_rows(spark)
    return dashboard.load_snapshot(spark, raw, as_of).as_rows(spark)


# Ingest latency and topic audits


def ingest_latency_by_hour(spark, warehouse):
    """Delay from event time to storage per storage hour."""
    return latency.ingest_latency_by_hour(_parsed(spark, warehouse, "src_partition", "event_at", "ingested_at"))


def ingest_outages(spark, warehouse):
    """Stretches of more than an hour in which nothing was stored from a topic partition."""
    return latency.ingest_outages(_read(spark, warehouse, "raw_events"))


def ingest_latency_percentiles(spark, warehouse):
    """Approximate delay percentiles per storage day."""
    return latency.ingest_latency_percentiles(_parsed(spark, warehouse, "src_partition", "event_at", "ingested_at"))


def extra_key_inventory(spark, warehouse):
    """Keys topic events carry beyond the required six."""
    return quality.extra_key_inventory(_read(spark, warehouse, "event_messages"))


def duplicate_payloads(spark, warehouse):
    """Payloads published more than once."""
    return quality.duplicate_payloads(_read(spark, warehouse, "event_messages"))


def committed_positions(spark, warehouse):
    """Current position of every consumer group on every topic partition."""
    return offsets.committed_positions(_read(spark, warehouse, "group_offsets"))


def consumer_lag(spark, warehouse):
    """Lag of every consumer group behind the retained events topic."""
    return offsets.consumer_lag(
        _read(spark, warehouse, "group_offsets"), _read(spark, warehouse, "event_messages")
    )


# Raw table audits and maintenance


def replay_duplicates(spark, warehouse):
    """Source positions stored more than once."""
    return quality.replay_duplicates(_read(spark, warehouse, "raw_events"))


def offset_coverage(spark, warehouse):
    """Stored offset range and gaps per partition."""
    return quality.offset_coverage(_read(spark, warehouse, "raw_events"))


def suspect_key_variants(spark, warehouse):
    """User ids and SKUs differing only by case or outer spaces."""
    return quality.suspect_key_variants(_parsed(spark, warehouse, "user_id", "sku"))


def dedupe_raw_events(spark, warehouse):
    """The raw table without replay copies, written to a new table."""
    raw = _read(spark, warehouse, "raw_events")
    return raw_table.write_deduplicated(raw, session.scratch_path(spark, "raw_events_deduplicated"))


def event_store_versions(spark, warehouse, user_ids=("usr_1000",), target=None):
    """Load the raw events into a versioned store, remove replays, recover lost records, erase users; one row per version."""
    return event_store.repaired_store(
        spark, _read(spark, warehouse, "raw_events"), _read(spark, warehouse, "event_messages"), user_ids,
        target or session.scratch_path(spark, "event_store"),
    ).history()


def erase_user_events(spark, warehouse, user_ids=("usr_1000",), target=None):
    """The stored events without those of the given users; staging and mart are rebuilt from them."""
    raw = _read(spark, warehouse, "raw_events")
    return history.erase_user_events(spark, raw, user_ids, target or session.scratch_path(spark, "erasure"))


def audit_ingest_losses(spark, warehouse, target=None):
    """What became of each topic partition's records; lost ones are written for another ingest."""
    return history.audit_ingest_losses(
        _read(spark, warehouse, "raw_events"), _read(spark, warehouse, "event_messages"),
        _read(spark, warehouse, "group_offsets"), INGEST_GROUP,
        target or session.scratch_path(spark, "recovery"),
    )


def unify_event_history(spark, warehouse, target=None):
    """Stored, topic and uploaded events as one typed table without replays."""
    return history.unify_event_history(
        _read(spark, warehouse, "raw_events"), _read(spark, warehouse, "event_messages"),
        _read(spark, warehouse, "event_files"), target or session.scratch_path(spark, "event_history"),
    )


def upsert_raw_events(spark, warehouse):
    """The raw table merged with the topic: each source position stored at most once more."""
    return raw_table.upsert_raw_events(
        spark,
        _read(spark, warehouse, "raw_events"),
        _read(spark, warehouse, "event_messages"),
        session.scratch_path(spark, "raw_events_additions"),
    )


# Data tests and model builds


def dq_not_null(spark, warehouse):
    """Null counts of the ten not-null tests."""
    return quality.dq_not_null(_staged(spark, warehouse))


def dq_accepted_values(spark, warehouse):
    """Event types outside the accepted values among all typed raw rows."""
    return quality.dq_accepted_values(_parsed(spark, warehouse, "event_type"))


def dq_report(spark, warehouse):
    """The eleven data tests, written as a results table."""
    return models.write_dq_report(_staged(spark, warehouse), session.scratch_path(spark, "data_tests"))


def staged_reports_from_table(spark, warehouse, target=None):
    """Store staged events by date, then report funnel and revenue from that table."""
    path = target or session.scratch_path(spark, "staged_events")
    models.write_staging(_staged(spark, warehouse), path)
    return typed_reports.funnel_and_revenue(models.read_staging(spark, path))


def refresh_models(spark, warehouse, target=None):
    """Rebuild staging, overwrite the mart, run the data tests; returns the mart."""
    raw = _read(spark, warehouse, "raw_events")
    return models.refresh_models(spark, raw, target or session.scratch_path(spark, "models"))


def incremental_stage_events(spark, warehouse, since=None, target=None):
    """Stage raw rows stored after ``since``, by default after the last run on ``target``, and append them."""
    raw = _read(spark, warehouse, "raw_events")
    root = target or session.scratch_path(spark, "incremental_staging")
    since = since or models.read_high_water_mark(spark, os.path.join(root, "high_water_mark"))
    return models.incremental_stage_events(
        spark, raw, os.path.join(root, "stg_events"), os.path.join(root, "high_water_mark"), since
    )


def hourly_counts_backfill(spark, warehouse):
    """Hourly counts for the whole history, written by event date."""
    return models.hourly_counts_backfill(
        _parsed(spark, warehouse, "event_at", "event_type"), session.scratch_path(spark, "hourly_counts")
    )


# Ingest jobs


def ingest_to_mart(spark, warehouse, target=None, brokers=None, every=None):
    """Ingest new topic records into a lasting store and refresh its staging, mart and data tests."""
    store = target or session.scratch_path(spark, "store")
    return flow.ingest_to_mart(spark, _records(spark, warehouse, brokers), store, every)


def ingest_event_stream(spark, warehouse, target=None, brokers=None, every=None):
    """Stream topic records into the raw table, quarantining rejects; returns the stored rows."""
    root = target or session.scratch_path(spark, "ingest")
    flow.ingest_records(spark, _records(spark, warehouse, brokers), root, every)
    return stream_ingest.read_accepted(spark, os.path.join(root, "events"))


def funnel_mart_history(spark, warehouse, target=None):
    """The funnel mart at the end of each storage date; later runs on ``target`` read only newly stored events."""
    session.configure(spark)
    root = target or session.scratch_path(spark, "funnel_history")
    mart.update_mart(stream_table(spark, warehouse, "raw_events"), root)
    return mart.mart_history(spark, root)


def stream_ingest_counts(spark, warehouse):
    """Stored and skipped counts of one streaming ingest run."""
    session.configure(spark)
    root = session.scratch_path(spark, "ingest")
    counters = stream_ingest.run_record_ingest(
        spark, stream_table(spark, warehouse, "event_messages"),
        os.path.join(root, "events"), os.path.join(root, "_checkpoint"),
    )
    return spark.createDataFrame(
        [(counters.valid_count, counters.invalid_count)], "valid_count bigint, invalid_count bigint"
    )


def ingest_landed_files(spark, warehouse, target=None):
    """Stream uploaded lines into the raw table, quarantining rejects; returns the stored rows."""
    session.configure(spark)
    root = target or session.scratch_path(spark, "file_ingest")
    sink = os.path.join(root, "events")
    stream_ingest.run_file_ingest(
        spark, stream_table(spark, warehouse, "event_files"), sink, os.path.join(root, "_checkpoint"),
    )
    return stream_ingest.read_accepted(spark, sink, file_source=True)


def landed_file_inventory(spark, warehouse):
    """Per uploaded file: line outcomes, upload time and retry flag."""
    return landed.landed_file_inventory(_read(spark, warehouse, "event_files"))


def resume_ingest_from_offsets(spark, warehouse):
    """Ingest from the ingest group's committed positions; returns the rows stored."""
    root = session.scratch_path(spark, "resume")
    return ingest.resume_ingest_from_offsets(
        spark,
        _read(spark, warehouse, "event_messages"),
        _read(spark, warehouse, "group_offsets"),
        events_path=os.path.join(root, "events"),
        commit_log_path=os.path.join(root, "group_offsets"),
    )


def publish_events(spark, warehouse, bootstrap_servers=None):
    """Publish stored events as wire messages (to a broker, or a file sink without one)."""
    raw = _read(spark, warehouse, "raw_events")
    sink = None if bootstrap_servers else session.scratch_path(spark, "published")
    return kafka.publish_events(raw, bootstrap_servers=bootstrap_servers, sink_path=sink)


# Live metrics over the stored-event stream


def _live(spark, warehouse, name):
    session.configure(spark)
    root = session.scratch_path(spark, "live")
    query = live.start_live_metric(spark, stream_table(spark, warehouse, "raw_events"), name, root)
    query.awaitTermination()
    return live.read_live_metric(spark, root, name)


def stream_funnel(spark, warehouse):
    """The dashboard funnel kept by a streaming query."""
    return _live(spark, warehouse, "funnel")


def stream_hourly_counts(spark, warehouse):
    """Whole-hour counts per type kept by a streaming query."""
    return _live(spark, warehouse, "hourly")


def stream_top_skus(spark, warehouse):
    """The revenue leaderboard kept by a streaming query."""
    return _live(spark, warehouse, "top_skus")


def stream_recent_events(spark, warehouse):
    """The live feed kept by a streaming query."""
    return _live(spark, warehouse, "recent")


def stream_total_events(spark, warehouse):
    """The stored-event count kept by a streaming query."""
    return _live(spark, warehouse, "total")


def stream_daily_active_users(spark, warehouse):
    """Approximate distinct active users per event date, kept by a streaming query."""
    return _live(spark, warehouse, "daily_active_users")


def _followed(spark, warehouse, target, name, writer) -> str:
    session.configure(spark)
    root = target or session.scratch_path(spark, name)
    follow_ups.follow(stream_table(spark, warehouse, "raw_events"), writer, root)
    return root


def stream_order_views(spark, warehouse, target=None):
    """Each order with the page view it came from, matched as events arrive."""
    return follow_ups.order_views(spark, _followed(spark, warehouse, target, "order_views", follow_ups.order_view_writer))


def cart_reminders(spark, warehouse, target=None):
    """Carts without an order within a day, reminded of and withdrawn as events arrive."""
    return follow_ups.open_reminders(spark, _followed(spark, warehouse, target, "reminders", follow_ups.reminder_writer))


def live_dashboard_refresh(spark, warehouse, target=None, every=None):
    """Refresh every live dashboard metric, once or at a pace; returns (section, item) rows."""
    session.configure(spark)
    root = target or session.scratch_path(spark, "live_dashboard")
    started = live.start_live_dashboard(
        spark, stream_table(spark, warehouse, "raw_events"), root, trigger=every or "once",
    )
    started.await_all()
    return live.live_dashboard_rows(spark, root)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("warehouse")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--as-of", help="UTC time for the 24-hour look-back (jobs that take as_of)")
    parser.add_argument("--since", help="UTC high-water mark (jobs that take since)")
    parser.add_argument("--target", help="lasting folder for what the job writes (jobs that take target)")
    parser.add_argument("--brokers", help="read the topic from these brokers (jobs that take brokers)")
    parser.add_argument("--every", help="go on at this pace until stopped, such as '1 minute' (jobs that take every)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")  # such as the counts of an ingest
    spark = session.build_session(f"clickmill-{args.job}")
    job = globals()[args.job]
    params = inspect.signature(job).parameters
    options = {}
    if args.as_of and "as_of" in params:
        options["as_of"] = datetime.fromisoformat(args.as_of)
    if args.since and "since" in params:
        options["since"] = datetime.fromisoformat(args.since)
    options |= {name: value for name in ("target", "brokers", "every") if (value := getattr(args, name)) and name in params}
    job(spark, args.warehouse, **options).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
