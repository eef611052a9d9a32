"""A plain-Python statement of the decoding rules, used as a brute-force check."""

from __future__ import annotations

import json
import re

JSON_NUMBER = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
STRINGS = ("Timestamp", "SensorId", "SensorType", "Status")
OBJECTS = ("Readings", "Location")


def _reject_constant(text):
    raise ValueError(text)


def _reject_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and JSON_NUMBER.match(v):
        return float(v)
    return None


def decode(value: bytes | None, strict: bool = False):
    """Return (record, reason): the decoded record or None and the rejection reason."""
    if value is None or len(value) == 0:
        return None, "null_or_empty"
    try:
        items = json.loads("[" + value.decode("utf-8") + "]", parse_constant=_reject_constant, object_pairs_hook=_reject_repeats)
    except ValueError:
        return None, "not_json"
    if len(items) != 1:
        return None, "not_json"
    obj = items[0]
    if not isinstance(obj, dict):
        return None, "not_object"
    if any(not isinstance(obj.get(k), str) for k in STRINGS) or any(not isinstance(obj.get(k), dict) for k in OBJECTS):
        return None, "bad_envelope"
    readings, text, location = {}, {}, {}
    for k, v in obj["Readings"].items():
        if v is None:
            readings[k] = float("nan") if strict else None
        elif _number(v) is not None:
            readings[k] = _number(v)
        elif strict:
            return None, "strict"
        else:
            text[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    for k, v in obj["Location"].items():
        if v is None:
            location[k] = float("nan") if strict else None
        elif _number(v) is not None:
            location[k] = _number(v)
        elif strict:
            return None, "strict"
        else:
            location[k] = None
    record = {k: obj[k] for k in STRINGS}
    record.update(Readings=readings, Location=location)
    if not strict:
        record["TextReadings"] = text
    return record, None
