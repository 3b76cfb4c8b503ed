"""Stored events as a table of whole versions.

A version is a note that names the folders with its rows and how it came
about. Readers take the latest note, which appears in one step: they see one
whole version, and a job that fails leaves no note. Folders are never
changed, so that a version which only adds rows shares those of the one before.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.json import decode_payload
from clickmill.operators.quality import dedupe_raw_events
from clickmill.plans.raw_table import RAW_COLUMNS, new_positions
from clickmill.schemas import RAW_EVENTS
from clickmill.sources.markers import add_note, names_in, read_note
from clickmill.sources.tables import filesystem

VERSIONS_SCHEMA = "version int, operation string, stored_rows bigint, added_rows bigint, removed_rows bigint"


def plain_user(user_id: Column) -> Column:
    """A user id without outer white space of any kind, in lower case."""
    return F.lower(F.regexp_replace(user_id, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def without_users(raw: DataFrame, user_ids: Iterable[str]) -> DataFrame:
    """``raw`` without the events of ``user_ids``, whose case and outer white space do not matter."""
    ids = raw.sparkSession.createDataFrame([(u,) for u in user_ids], "given string").select(plain_user(F.col("given")).alias("given"))
    decoded = decode_payload(raw, "event_json", fields=("user_id",))
    return decoded.withColumn("plain", plain_user(F.col("user_id"))).join(
        F.broadcast(ids), F.col("plain") == F.col("given"), "left_anti"
    ).select(*RAW_COLUMNS)


class EventStore:
    """The versions below the folder ``root``, and the operations that make new ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.notes = spark, root, os.path.join(root, "versions")
        self.written: set[str] = set()  # folders that this object wrote, and so may delete

    def versions(self) -> list[dict]:
        """What each version's note says, from the first."""
        names = [n for n in names_in(self.spark, self.notes) if n.startswith("version-")]
        return [json.loads(read_note(self.spark, self.notes, name)) for name in names]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the live one. They stay the same while newer versions appear."""
        names = [f"version-{version:09d}"] if version else [n for n in names_in(self.spark, self.notes) if n.startswith("version-")][-1:]
        folders = json.loads(read_note(self.spark, self.notes, names[0]))["folders"] if names else []
        if not folders:
            return self.spark.createDataFrame([], RAW_EVENTS)
        return self.spark.read.schema(RAW_EVENTS).parquet(*[os.path.join(self.root, f) for f in folders])

    def history(self) -> DataFrame:
        """One row per version: its operation and rows."""
        columns = [c.split()[0] for c in VERSIONS_SCHEMA.split(", ")]
        return self.spark.createDataFrame([tuple(v[c] for c in columns) for v in self.versions()], VERSIONS_SCHEMA)

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        folder = f"rows-{uuid.uuid4().hex}"
        self.written.add(folder)
        path = os.path.join(self.root, folder)
        rows.select(*RAW_COLUMNS).write.parquet(path)
        return folder, self.spark.read.schema(RAW_EVENTS).parquet(path).count()

    def _publish(self, before: list[dict], operation: str, folders: list[str], stored: int, added: int, removed: int) -> None:
        version = len(before) + 1
        note = {
            "version": version, "operation": operation, "folders": folders,
            "stored_rows": stored, "added_rows": added, "removed_rows": removed,
        }
        add_note(self.spark, self.notes, f"version-{version:09d}", json.dumps(note))

    def _replace(self, operation: str, rows: DataFrame, before: list[dict]) -> None:
        """A version of ``rows``, which are a part of the live ones."""
        folder, stored = self._write(rows)
        self._publish(before, operation, [folder], stored, 0, before[-1]["stored_rows"] - stored)

    def _add(self, operation: str, rows: DataFrame, before: list[dict]) -> None:
        """A version with ``rows`` beside the live ones."""
        folder, added = self._write(rows)
        live = before[-1] if before else {"folders": [], "stored_rows": 0}
        self._publish(before, operation, [*live["folders"], folder], live["stored_rows"] + added, added, 0)

    def load(self, raw: DataFrame) -> None:
        """Fill the empty store with ``raw``."""
        before = self.versions()
        if before:
            raise ValueError(f"{self.root} already has events")
        self._add("load", raw, before)

    def dedupe(self) -> None:
        """Keep one row per source position."""
        before = self.versions()
        self._replace("dedupe", dedupe_raw_events(self.read()), before)

    def recover(self, messages: DataFrame) -> None:
        """Add the valid records of ``messages`` whose position is not stored."""
        before = self.versions()
        self._add("recover", new_positions(self.read(), messages, datetime.now(timezone.utc)), before)

    def erase(self, user_ids: Iterable[str]) -> list[str]:
        """Remove all events of ``user_ids``, also from older versions.

        Their rows' folders are deleted if this object wrote them. Returns
        the others, which whoever manages the store has to delete: until then
        they hold erased rows, though no version in use does.
        """
        before = self.versions()
        self._replace("erase", without_users(self.read(), user_ids), before)
        older = {folder for version in before for folder in version["folders"]}
        for folder in older & self.written:
            path, fs = filesystem(self.spark, os.path.join(self.root, folder))
            fs.delete(path, True)
        return sorted(older - self.written)


def repaired_store(spark: SparkSession, raw: DataFrame, messages: DataFrame, user_ids: Iterable[str], root: str) -> EventStore:
    """A new store at ``root`` from ``raw``: replays removed, lost records recovered, then ``user_ids`` erased."""
    store = EventStore(spark, root)
    store.load(raw)
    store.dedupe()
    store.recover(messages)
    store.erase(user_ids)
    return store
