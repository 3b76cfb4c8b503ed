"""Plain-Python statement of the event rules, used to check the Spark jobs.

It works one payload at a time with the standard ``json`` module, so it is
an independent brute-force implementation of the same rules.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

EVENT_TYPES = ("page_view", "add_to_cart", "order_placed")
REQUIRED = ("event_type", "user_id", "session_id", "sku", "price", "timestamp")
_PRICE_TEXT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_TIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
_WS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(name)


def load_object(payload):
    """The decoded object, or None when the payload is not one strict JSON object."""
    if payload is None:
        return None
    text = payload.strip(_WS)
    if not text.startswith("{"):
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def price_of(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and _PRICE_TEXT.fullmatch(value):
        return float(value)
    return None


def reason_of(payload):
    obj = load_object(payload)
    if obj is None:
        return "malformed_json"
    if any(k not in obj for k in REQUIRED):
        return "missing_fields"
    if not isinstance(obj["event_type"], str) or obj["event_type"] not in EVENT_TYPES:
        return "unknown_event_type"
    price = price_of(obj["price"])
    if price is None or math.isnan(price) or not abs(price) < 1e12:
        return "invalid_price"
    if price <= 0:
        return "non_positive_price"
    return "ok"


def text_of(obj, key):
    if obj is None:
        return None
    value = obj.get(key)
    return value if isinstance(value, str) else None


def event_time(text):
    """UTC instant (naive datetime in UTC) of an ISO event-time string, or None."""
    if not isinstance(text, str):
        return None
    m = _TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        ts = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                      int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 23 or minutes > 59:
            return None
        ts = ts - sign * timedelta(hours=hours, minutes=minutes)
    return ts


def parse_row(event_json):
    """The typed fields of one stored payload, as parse_raw_events defines them."""
    obj = load_object(event_json)
    return {
        "user_id": text_of(obj, "user_id"),
        "session_id": text_of(obj, "session_id"),
        "event_type": text_of(obj, "event_type"),
        "sku": text_of(obj, "sku"),
        "price": price_of(obj.get("price")) if obj is not None else None,
        "event_at": event_time(obj.get("timestamp")) if obj is not None else None,
    }


def utc_naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts
