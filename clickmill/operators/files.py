"""Uploaded JSON-lines files: line cleaning, judging and per-file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.validation import OK, accepted_event_json, judge, reason_detail

RETRY_MARKER = "/retry/"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (one trailing CR dropped; a BOM dropped on line 1) and ``is_blank``."""
    no_cr = F.regexp_replace(F.col("line"), "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "\\A\ufeff", "")).otherwise(no_cr)
    return lines.withColumn("text", text).withColumn(
        "is_blank", F.regexp_replace(F.col("text"), "(?U)\\s", "") == ""
    )


def judge_lines(
    lines: DataFrame, keep_object: bool = False, with_messages: bool = False, with_event_time: bool = False
) -> DataFrame:
    """Non-blank lines with decoded fields, ``reason`` and ``is_valid``; blank lines dropped."""
    cleaned = clean_lines(lines).where(~F.col("is_blank"))
    return judge(
        cleaned, "text", keep_object=keep_object, with_messages=with_messages, with_event_time=with_event_time
    )


def accepted_lines(lines: DataFrame, ingested_at=None) -> DataFrame:
    """Raw rows for accepted lines: event_json, ingested_at, file_path, line_no."""
    judged = judge_lines(lines, keep_object=True).where(F.col("reason") == OK)
    return judged.select(
        accepted_event_json(F.col("text")).alias("event_json"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
        "file_path",
        "line_no",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows for rejected lines, with reason and detail."""
    judged = judge_lines(lines, with_messages=True).where(F.col("reason") != OK)
    return judged.select(
        "file_path", "line_no", "modified_at", F.col("text").alias("payload"), "reason",
        reason_detail(F.col("text")).alias("detail"),
    )


def landed_file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank/accepted/rejected counts, upload time and retry flag."""
    cleaned = clean_lines(lines)
    judged = judge(cleaned, "text")
    outcome_ok = F.col("reason") == OK
    return judged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.count_if(~F.col("is_blank") & outcome_ok).alias("accepted_lines"),
        F.count_if(~F.col("is_blank") & ~outcome_ok).alias("rejected_lines"),
        F.max("modified_at").alias("modified_at"),
    ).withColumn("is_retry", F.col("file_path").contains(RETRY_MARKER))
