"""Strict decoding of storefront event payloads into typed columns.

Every payload (a topic record's value, a stored ``event_json`` or an uploaded
line) goes through :func:`decode_payload`, which is made only of built-in
Spark expressions so it stays JVM-side and runs inside whole-stage stages.

Rules enforced here:

* A payload is *decoded* only when it is one strict JSON object, optionally
  surrounded by JSON white space.  Single quotes, a byte-order mark, bare
  ``NaN``/``Infinity``, trailing commas, truncated text and trailing text all
  fail.  ``try_parse_json`` is strict about the first five but stops reading
  after the first value, so the payload is parsed inside an array that ends
  with the payload's own digest: any text after the object either breaks the
  array or displaces the digest, which no payload can contain.
* A repeated key takes its last value (the session must allow duplicate keys
  in variants; see :func:`clickmill.session.configure`).
* Key presence is kept apart from a JSON ``null``: an absent key gives a SQL
  NULL variant, a present ``null`` gives a variant null.
* Text fields are taken only from JSON strings, exactly as sent.
* A price is a JSON number, or a string in plain decimal or exponent notation
  with no white space; anything else (booleans, ``"NaN"``, ``"inf"``,
  ``"1_000"``, ``"1d"``, ``"12,50"``) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.time import parse_event_time

# The six keys every wire event must carry, in wire order.
REQUIRED_KEYS = ("event_type", "user_id", "session_id", "sku", "price", "timestamp")

# The text fields that are taken from JSON strings.
TEXT_KEYS = ("event_type", "user_id", "session_id", "sku")

# JSON white space is space, tab, line feed and carriage return.
_JSON_WS = " \t\n\r"

# Plain decimal or exponent notation, no white space, optional sign.
PRICE_TEXT_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_NUMERIC_VARIANT_TYPES = r"\A(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))\z"


def _variant_type(v: Column) -> Column:
    """Type name of a scalar variant (``STRING``, ``BIGINT``, ``DECIMAL(4,2)``...)."""
    return F.schema_of_variant(v)


def json_text(v: Column) -> Column:
    """JSON text of a variant value; NULL when the value is absent."""
    return F.to_json(v)


def wrap_payload(payload: Column) -> Column:
    """The payload parsed inside ``[payload, marker]``; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), F.md5(payload), F.lit('"]')))


def object_from_wrapped(payload: Column, wrapped: Column) -> Column:
    """The top-level object of a wrapped payload, or NULL if the payload is not one strict object."""
    first = F.variant_get(wrapped, "$[0]", "variant")
    well_formed = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(payload))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.ltrim(payload, F.lit(_JSON_WS)).startswith("{")
    )
    return F.when(F.coalesce(well_formed, F.lit(False)), first)


def parse_object(payload: Column) -> Column:
    """Variant holding the payload's top-level object, or NULL if not strict JSON.

    White space around the object is allowed; anything else is rejected.
    """
    return object_from_wrapped(payload, wrap_payload(payload))


def _field(obj: Column, key: str) -> Column:
    return F.variant_get(obj, f"$.{key}", "variant")


def string_value(v: Column) -> Column:
    """The string when ``v`` is a JSON string, else NULL."""
    return F.when(_variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def price_value(v: Column) -> Column:
    """Price as double: a JSON number, or a string in decimal/exponent notation."""
    vtype = _variant_type(v)
    as_text = F.variant_get(v, "$", "string")
    return (
        F.when(vtype.rlike(_NUMERIC_VARIANT_TYPES), F.variant_get(v, "$", "double"))
        .when((vtype == "STRING") & as_text.rlike(PRICE_TEXT_PATTERN), as_text.try_cast("double"))
    )


def scalar_text(v: Column) -> Column:
    """A JSON string unchanged; any other value as its JSON text; NULL if absent or null."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(_variant_type(v) == "STRING", F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def exact_text(payload: Column, key: str, v: Column) -> Column:
    """Like :func:`scalar_text` for a top-level ``key``, but a number keeps the digits it was sent with."""
    value = F.variant_get(v, "$", "double")
    numbers = F.regexp_extract_all(payload, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    as_sent = F.try_element_at(F.filter(numbers, lambda text: text.try_cast("double") == value), F.lit(-1))
    return F.when(_variant_type(v).rlike(_NUMERIC_VARIANT_TYPES), as_sent).otherwise(scalar_text(v))


def decode_payload(
    df,
    payload_col: str = "value",
    keep_object: bool = False,
    with_event_time: bool = False,
    with_checks: bool = False,
    with_messages: bool = False,
    with_time_json: bool = False,
    fields: tuple[str, ...] | None = None,
):
    """Add the decoded event fields of ``payload_col`` to ``df``.

    ``fields`` limits the decoded event fields to those named (any of
    ``event_type``, ``user_id``, ``session_id``, ``sku``, ``price``,
    ``event_time_text``); each field costs a lookup per row, so jobs name
    only what they read.

    Always added: ``decoded`` (a strict JSON object), ``event_type``,
    ``user_id``, ``session_id``, ``sku`` (JSON strings exactly), ``price``
    (double) and ``event_time_text`` (the timestamp when a JSON string).
    On request: ``event_at`` (``with_event_time``); ``missing_keys``, the
    absent required keys sorted, NULL when not decoded (``with_checks``);
    ``event_type_json`` and ``price_json``, those values as text
    (``with_messages``); ``event_time_json``, the timestamp value as text,
    numbers included (``with_time_json``); ``payload_object``, the variant
    object (``keep_object``). Existing columns with these names are replaced.

    The decoded fields leave through a one-row ``inline`` generator. Filters
    on them (type, price, event time) therefore stay above it: the optimizer
    cannot push them down into the parse and substitute the parse
    expression into the filter, which would parse every payload once for
    the filter and again for the projection.
    """
    obj = "payload_object"
    # The parse is its own projection, so the three reads of its result
    # below share one parse per payload.
    staged = df.withColumn("_wrapped", wrap_payload(F.col(payload_col)))
    staged = staged.withColumn(obj, object_from_wrapped(F.col(payload_col), F.col("_wrapped")))
    wanted = set(fields) if fields is not None else {*TEXT_KEYS, "price", "event_time_text"}
    need_time = bool(wanted & {"event_time_text"}) or with_event_time or with_time_json
    keys = [
        k for k in REQUIRED_KEYS
        if with_checks
        or (k in TEXT_KEYS and k in wanted)
        or (k == "price" and ("price" in wanted or with_messages))
        or (k == "event_type" and with_messages)
        or (k == "timestamp" and need_time)
    ]
    staged = staged.select("*", *[_field(F.col(obj), k).alias(f"_v_{k}") for k in keys])
    if need_time:
        staged = staged.select("*", string_value(F.col("_v_timestamp")).alias("_time_text"))
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_v_{k}").isNull(), F.lit(k)) for k in sorted(REQUIRED_KEYS)])
    )
    decoded = [
        *([F.col(obj).alias(obj)] if keep_object else []),
        F.col(obj).isNotNull().alias("decoded"),
        *[string_value(F.col(f"_v_{k}")).alias(k) for k in TEXT_KEYS if k in wanted or with_checks],
        *([price_value(F.col("_v_price")).alias("price")] if "price" in wanted or with_checks else []),
        *([F.col("_time_text").alias("event_time_text")] if "event_time_text" in wanted else []),
        *([parse_event_time(F.col("_time_text")).alias("event_at")] if with_event_time else []),
        *([F.when(F.col(obj).isNotNull(), missing).alias("missing_keys")] if with_checks else []),
        *([json_text(F.col("_v_event_type")).alias("event_type_json"),
           scalar_text(F.col("_v_price")).alias("price_json")] if with_messages else []),
        *([exact_text(F.col(payload_col), "timestamp", F.col("_v_timestamp")).alias("event_time_json")]
          if with_time_json else []),
    ]
    kept = [c for c in df.columns if c not in _DECODED_COLUMNS]
    return staged.select(*kept, F.inline(F.array(F.struct(*decoded))))


_DECODED_COLUMNS = {
    "payload_object", "decoded", "missing_keys", *TEXT_KEYS, "price", "event_time_text",
    "event_time_json", "event_type_json", "price_json", "event_at",
}


def object_keys(payload: Column) -> Column:
    """Distinct top-level key names of a payload that is a JSON object."""
    return F.array_distinct(F.json_object_keys(F.trim(payload, F.lit(_JSON_WS))))
