"""The event rules every topic record or uploaded line is judged by.

Rules, first failure wins:

1. ``malformed_json``: null, empty or not one strict JSON object;
2. ``missing_fields``: a required key is absent (a null value is present);
3. ``unknown_event_type``: not exactly one of the three known types;
4. ``invalid_price``: not a finite number below 1e12 in magnitude, given as
   a JSON number or a decimal/exponent string;
5. ``non_positive_price``: price <= 0;
6. otherwise ``ok``.

All of it is one ``CASE`` over decoded columns: no UDF, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.json import decode_payload
from clickmill.functions.math import pct
from clickmill.functions.time import utc_hour
from clickmill.schemas import EVENT_TYPES

OK = "ok"
MALFORMED_JSON = "malformed_json"
MISSING_FIELDS = "missing_fields"
UNKNOWN_EVENT_TYPE = "unknown_event_type"
INVALID_PRICE = "invalid_price"
NON_POSITIVE_PRICE = "non_positive_price"

REASONS = (OK, MALFORMED_JSON, MISSING_FIELDS, UNKNOWN_EVENT_TYPE, INVALID_PRICE, NON_POSITIVE_PRICE)

# Prices must be below this magnitude.
PRICE_LIMIT = 1e12


def _valid_price(price: Column) -> Column:
    return (
        price.isNotNull()
        & ~F.isnan(price)
        & (F.abs(price) < F.lit(PRICE_LIMIT))
    )


def reason_code() -> Column:
    """The reason code over the columns added by ``decode_payload``."""
    return (
        F.when(~F.col("decoded"), F.lit(MALFORMED_JSON))
        .when(F.size("missing_keys") > 0, F.lit(MISSING_FIELDS))
        .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), F.lit(UNKNOWN_EVENT_TYPE))
        .when(~_valid_price(F.col("price")), F.lit(INVALID_PRICE))
        .when(F.col("price") <= 0, F.lit(NON_POSITIVE_PRICE))
        .otherwise(F.lit(OK))
    )


def reason_detail(payload: Column) -> Column:
    """A readable message naming the missing keys or the offending value."""
    reason = F.col("reason")
    type_text = F.coalesce(F.col("event_type"), F.col("event_type_json"), F.lit("null"))
    price_text = F.coalesce(F.col("price_json"), F.lit("null"))
    return (
        F.when(reason == MISSING_FIELDS, F.array_join(F.col("missing_keys"), ", "))
        .when(reason == UNKNOWN_EVENT_TYPE, F.concat(F.lit("unknown event_type: "), type_text))
        .when(reason == INVALID_PRICE, F.concat(F.lit("invalid price: "), price_text))
        .when(
            reason == NON_POSITIVE_PRICE,
            F.concat(F.lit("price must be positive: "), price_text,
                     F.lit(" ("), F.col("price").cast("string"), F.lit(")")),
        )
        .when(
            reason == MALFORMED_JSON,
            F.when(payload.isNull(), F.lit("payload is null"))
            .when(F.trim(payload, F.lit(" \t\n\r")) == "", F.lit("payload is empty"))
            .otherwise(F.lit("payload is not a strict JSON object")),
        )
    )


def judge(
    df: DataFrame,
    payload_col: str,
    keep_object: bool = False,
    with_event_time: bool = False,
    with_messages: bool = False,
) -> DataFrame:
    """``df`` with decoded fields, ``reason`` and ``is_valid`` added.

    ``with_messages`` also decodes what :func:`reason_detail` needs.
    """
    decoded = decode_payload(
        df, payload_col, keep_object=keep_object, with_event_time=with_event_time,
        with_checks=True, with_messages=with_messages,
    )
    return decoded.withColumn("reason", reason_code()).withColumn("is_valid", F.col("reason") == OK)


def validate_events(messages: DataFrame) -> DataFrame:
    """Judge every topic record: position, ``is_valid`` and ``reason``."""
    judged = judge(messages.select("src_partition", "src_offset", "value"), "value")
    return judged.select("src_partition", "src_offset", "is_valid", "reason")


def quarantine_rejects(messages: DataFrame) -> DataFrame:
    """Rejected topic records with reason and a readable detail message."""
    judged = judge(messages, "value", with_messages=True).where(F.col("reason") != OK)
    return judged.select(
        "src_partition",
        "src_offset",
        "published_at",
        F.col("value").alias("payload"),
        "reason",
        reason_detail(F.col("value")).alias("detail"),
    )


def accepted_event_json(payload: Column) -> Column:
    """The stored form of an accepted payload: exactly its keys and values.

    A payload without a repeated key is stored as sent, minus surrounding
    white space (numbers keep their original text). One with a repeated key
    is re-serialised from the decoded object, which holds each key once
    with its last value. Needs ``payload_object`` (``keep_object=True``).
    """
    keys = F.json_object_keys(payload)
    unique_keys = F.size(keys) == F.size(F.array_distinct(keys))
    return F.when(unique_keys, F.trim(payload, F.lit(" \t\n\r"))).otherwise(
        F.to_json(F.col("payload_object"))
    )


def ingest_counts(messages: DataFrame) -> DataFrame:
    """One row: records judged ok and all the others."""
    judged = judge(messages.select("value"), "value")
    return judged.agg(
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Records per (partition, reason), ``ok`` included."""
    judged = judge(messages.select("src_partition", "value"), "value")
    return judged.groupBy("src_partition", "reason").agg(F.count(F.lit(1)).alias("records"))


def reject_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Per UTC hour of publishing: records, rejected records and the rejected share.

    A sudden rise points at a client release or producer sending bad events.
    """
    judged = judge(messages.select("published_at", "value"), "value")
    per_hour = judged.groupBy(utc_hour(F.col("published_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )
    return per_hour.withColumn("reject_pct", pct(F.col("rejected"), F.col("records")))
