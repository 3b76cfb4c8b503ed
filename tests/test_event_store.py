"""The versioned store of events: whole versions, failures, and nothing left of erased users."""

import os

import pytest

import brute
from clickmill import jobs
from clickmill.operators.quality import dedupe_raw_events
from clickmill.plans.event_store import EventStore
from clickmill.sources.tables import read_table


def _rows(df):
    return brute.normalize([tuple(r) for r in df.collect()])


def _is_erased(payload):
    user = brute.R.parse_row(payload)["user_id"]
    return user is not None and user.strip().lower() == "usr_1000"


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_versions_count_their_rows(spark, small_dir, odd_dir, folder, workdir):
    warehouse = small_dir if folder == "small" else odd_dir
    raw = brute.load(os.path.join(warehouse, "raw_events.parquet"))
    messages = brute.load(os.path.join(warehouse, "event_messages.parquet"))
    positions, kept = {}, []
    for r in raw:
        at = (r["src_partition"], r["src_offset"])
        if None in at:
            kept.append(r["event_json"])
        else:
            positions[at] = min(positions.get(at, (r["ingested_at"], r["event_json"])), (r["ingested_at"], r["event_json"]))
    kept += [payload for _, payload in positions.values()]
    by_position = {(m["src_partition"], m["src_offset"]): m["value"] for m in messages}
    found = [by_position[p, o] for p, o, valid, _ in brute.validate(messages) if valid and (p, o) not in positions]
    erased = sum(map(_is_erased, kept + found))
    want = [
        (1, "load", len(raw), len(raw), 0), (2, "dedupe", len(kept), 0, len(raw) - len(kept)),
        (3, "recover", len(kept) + len(found), len(found), 0), (4, "erase", len(kept) + len(found) - erased, 0, erased),
    ]
    assert erased and [tuple(r) for r in jobs.event_store_versions(spark, warehouse, target=workdir).collect()] == want
    # No file below the store has a row of an erased user.
    stored = spark.read.parquet(os.path.join(workdir, "rows-*"))
    assert stored.count() == want[-1][2] and not any(_is_erased(r.event_json) for r in stored.collect())


def test_readers_keep_their_version_and_failures_leave_the_live_one(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    store = EventStore(spark, workdir)
    assert store.read().count() == 0
    store.load(raw)
    reading = store.read()
    store.dedupe()
    assert reading.count() == raw.count()
    assert _rows(store.read()) == _rows(dedupe_raw_events(raw))
    assert _rows(store.read(1)) == _rows(raw)

    live = store.versions()
    with pytest.raises(Exception):
        store.recover(raw)  # not a table of topic records
    with pytest.raises(ValueError):
        store.load(raw)
    assert store.versions() == live
    # Of two jobs that start from the same version, the second fails.
    before = store.versions()
    store.erase(["nobody"])
    with pytest.raises(FileExistsError):
        store._replace("dedupe", raw, before)
    assert [v["operation"] for v in store.versions()] == ["load", "dedupe", "erase"]


def test_folders_of_earlier_runs_are_named_not_deleted(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "raw_events")
    EventStore(spark, workdir).load(raw)
    left = EventStore(spark, workdir).erase([" USR_1000"])
    assert len(left) == 1 and os.path.isdir(os.path.join(workdir, left[0]))
