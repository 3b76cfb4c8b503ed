"""Jobs whose result SQL can state, compared with that SQL run by DuckDB on the same tables."""

import os

import duckdb
import pytest

import brute
from clickmill import jobs
from clickmill.operators import latency, metrics, offsets, quality

STATED = {
    "committed_positions": offsets.COMMITTED_POSITIONS_SQL,
    "consumer_lag": offsets.CONSUMER_LAG_SQL,
    "duplicate_payloads": quality.DUPLICATE_PAYLOADS_SQL,
    "replay_duplicates": quality.REPLAY_DUPLICATES_SQL,
    "offset_coverage": quality.OFFSET_COVERAGE_SQL,
    "total_events": metrics.TOTAL_EVENTS_SQL,
    "ingest_outages": latency.INGEST_OUTAGES_SQL,
}


def _duckdb(warehouse: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("event_messages", "raw_events", "event_files", "group_offsets"):
        path = os.path.join(warehouse, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["small", "odd"])
def warehouse(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name", sorted(STATED))
def test_job_equals_sql(spark, warehouse, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, warehouse).collect()]
    expected = _duckdb(warehouse, STATED[name])
    assert brute.normalize(got) == brute.normalize(expected)
