"""Small facts beside a table, such as marks and version numbers, that appear in one step.

A marker is an empty file whose name says it all, so that no reader can find
it half written. A note is a short text that is written aside and then
renamed into place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from clickmill.sources.tables import filesystem


def add_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create the marker ``name`` in ``folder``."""
    path, fs = filesystem(spark, f"{folder}/{name}")
    fs.create(path, True).close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of all markers, notes and folders in ``folder``, in order; none if it does not exist."""
    path, fs = filesystem(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def add_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write ``text`` as the note ``name``; fails if there already is one, so that of two writers one wins."""
    path, fs = filesystem(spark, f"{folder}/{name}")
    aside, _ = filesystem(spark, f"{folder}/_{uuid.uuid4().hex}")
    out = fs.create(aside, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(path) or not fs.rename(aside, path):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def read_note(spark: SparkSession, folder: str, name: str) -> str:
    """The text of the note ``name``."""
    path, fs = filesystem(spark, f"{folder}/{name}")
    stream = fs.open(path)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()
