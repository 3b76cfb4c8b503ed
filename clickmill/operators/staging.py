"""From stored JSON to typed events: decode, parse, stage and encode.

``parse_raw_events`` is the one place stored JSON becomes typed columns;
every report reads its output (or ``stage_events``) so the parsing rules are
written once. Parsing is a narrow, map-only step: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.json import REQUIRED_KEYS, decode_payload
from clickmill.schemas import EVENT_TYPES, PARSED_EVENT_COLUMNS, STAGED_EVENT_COLUMNS


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode every topic record's JSON, keeping records that fail to decode.

    One row per record: ``decoded`` says whether the value is a strict JSON
    object; fields are NULL when absent, null or of the wrong JSON type;
    ``extra_keys`` lists the other top-level keys, sorted (NULL when not
    decoded).
    """
    decoded = decode_payload(messages.select("src_partition", "src_offset", "value"), "value")
    extra = F.array_sort(
        F.array_except(
            F.array_distinct(F.json_object_keys(F.trim(F.col("value"), F.lit(" \t\n\r")))),
            F.array(*[F.lit(k) for k in REQUIRED_KEYS]),
        )
    )
    return decoded.select(
        "src_partition",
        "src_offset",
        "decoded",
        "event_type",
        "user_id",
        "session_id",
        "sku",
        "price",
        "event_time_text",
        F.when(F.col("decoded"), extra).alias("extra_keys"),
    )


def parse_raw_events(
    raw: DataFrame, keep_time_text: bool = False, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Project every stored raw event into typed columns, without filtering.

    Exact repeats and replays stay. ``event_at`` is the UTC instant of the
    ``timestamp`` string, NULL when absent, not a string or not ISO-8601.
    With ``keep_time_text`` the original time value is kept as
    ``event_time_json`` for feeds that show it. ``columns`` names the typed
    columns wanted (all by default); only the JSON fields behind them are
    decoded.
    """
    wanted = tuple(columns) if columns is not None else PARSED_EVENT_COLUMNS
    decoded = decode_payload(
        raw,
        "event_json",
        with_event_time="event_at" in wanted,
        with_time_json=keep_time_text,
        fields=tuple(c for c in wanted if c in ("event_type", "user_id", "session_id", "sku", "price")),
    )
    out = [F.col(c) for c in PARSED_EVENT_COLUMNS if c in wanted]
    if keep_time_text:
        out.append(F.col("event_time_json"))
    return decoded.select(*out)


def staging_filter(parsed: DataFrame) -> DataFrame:
    """Rows of known event types with a positive price."""
    return parsed.where(F.col("event_type").isin(*EVENT_TYPES) & (F.col("price") > 0))


def stage_events(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The staging model: typed raw events of the three known types with price > 0.

    Null users, sessions, SKUs and event times stay; repeats are kept.
    ``columns`` names the staged columns wanted (all by default).
    """
    wanted = tuple(columns) if columns is not None else STAGED_EVENT_COLUMNS
    parsed = parse_raw_events(raw, columns=tuple({*wanted, "event_type", "price"}))
    return staging_filter(parsed).select(*[c for c in STAGED_EVENT_COLUMNS if c in wanted])


def stage_with_payload(raw: DataFrame) -> DataFrame:
    """Staged events that keep ``payload_object``, for reports on keys beyond the required ones."""
    return staging_filter(decode_payload(raw, "event_json", keep_object=True, with_event_time=True))


def encode_events(raw: DataFrame) -> DataFrame:
    """Serialise stored events back to the six-key wire form, nulls written out.

    ``timestamp`` is the original event-time text; a time sent as a number
    becomes the text of that number, which parses to no time, as before.
    ``price`` is a JSON number.
    """
    decoded = decode_payload(raw, "event_json", with_time_json=True,
                             fields=("event_type", "user_id", "session_id", "sku", "price"))
    wire = F.to_json(
        F.struct(
            F.col("event_type"),
            F.col("user_id"),
            F.col("session_id"),
            F.col("sku"),
            F.col("price"),
            F.col("event_time_json").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return decoded.select("src_partition", "src_offset", wire.alias("wire"))
