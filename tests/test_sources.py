"""Source adapters that need no broker: Kafka rows to records, committed positions to offsets."""

from datetime import datetime

from clickmill.operators.offsets import group_positions
from clickmill.sources import kafka


def test_kafka_rows_become_records(spark):
    # Made-up rows in the shape Spark's Kafka source produces.
    rows = [(None, b'{"event_type":"page_view"}', "storefront.events", 2, 41, datetime(2026, 3, 1), 0)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    records = kafka.as_records(spark.createDataFrame(rows, schema))
    assert records.columns == ["src_partition", "src_offset", "published_at", "value"]
    assert tuple(records.collect()[0]) == (2, 41, datetime(2026, 3, 1), '{"event_type":"page_view"}')


def test_starting_offsets_from_commits(spark):
    # Made-up commit log: a rewind on partition 0 wins, other groups and topics are ignored.
    commits = spark.createDataFrame([
        ("g", "storefront.events", 0, 500, datetime(2026, 3, 1), None),
        ("g", "storefront.events", 0, 120, datetime(2026, 3, 2), "rewind"),
        ("g", "storefront.events", 1, 77, datetime(2026, 3, 1), None),
        ("other", "storefront.events", 1, 999, datetime(2026, 3, 3), None),
        ("g", "storefront.audit", 2, 5, datetime(2026, 3, 3), None),
    ], "group_id string, topic string, src_partition int, committed_offset long, committed_at timestamp, "
       "commit_metadata string")
    offsets = kafka.starting_offsets_json(group_positions(commits, "g"))
    assert offsets == {"storefront.events": {"0": 120, "1": 77}}


def test_command_line_runs_a_job(spark, small_dir, capsys):
    from clickmill import jobs
    jobs.main(["hourly_event_counts", small_dir, "--as-of", "2026-03-20T12:00:00+00:00", "--show", "2"])
    out = capsys.readouterr().out
    assert "event_count" in out and "only showing top 2 rows" in out
