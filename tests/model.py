"""Plain-Python model of the message rules, used to check the Spark code.

It decodes each body with the standard ``json`` module and applies the
validity rules record by record, one message at a time.
"""

from __future__ import annotations

import json

from veloledger.schemas import (INFORMATION_FIELDS, REGION_FIELDS, STATUS_FIELDS,
                                WEATHER_FIELDS)

GBFS = {
    "station_status": ("stations", STATUS_FIELDS),
    "station_information": ("stations", INFORMATION_FIELDS),
    "system_regions": ("regions", REGION_FIELDS),
}

_MISSING = object()


def _fits(value, kind):
    if value is None:
        return True
    if kind == "int":
        return type(value) is int and -(2 ** 31) <= value < 2 ** 31
    if kind == "bigint":
        return type(value) is int and -(2 ** 63) <= value < 2 ** 63
    if kind == "double":
        return type(value) in (int, float)
    if kind == "string":
        return type(value) is str
    if kind == "boolean":
        return type(value) is bool
    if kind == "string_array":
        return type(value) is list and all(x is None or type(x) is str for x in value)
    if kind == "service_array":
        return type(value) is list and all(x is None or type(x) in (str, dict) for x in value)
    if kind == "string_map":
        return type(value) is dict and all(x is None or type(x) is str for x in value.values())
    raise ValueError(kind)


def _convert(value, kind):
    if value is None:
        return None
    if kind == "double":
        return float(value)
    if kind == "service_array":
        return [x if not isinstance(x, dict) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)
                for x in value]
    return value


def _decode(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return _MISSING


def judge(feed, status_code, body):
    """(reason, rows) for one message; rows are tuples in bronze order."""
    if status_code is None:
        return "no_response", []
    if not 200 <= status_code <= 299:
        return "http_error", []
    doc = _decode(body)
    if not isinstance(doc, dict):
        return "bad_json", []
    if feed == "weather":
        return _judge_weather(doc)
    key, fields = GBFS[feed]
    data = doc.get("data")
    records = data.get(key) if isinstance(data, dict) else None
    if not isinstance(records, list):
        return "missing_envelope", []
    id_name = fields[0][0]
    if any(not isinstance(r, dict) or r.get(id_name) is None for r in records):
        return "null_id", []
    if any(not _fits(r.get(name), kind) for r in records for name, kind in fields):
        return "bad_type", []
    return None, [tuple(_convert(r.get(name), kind) for name, kind in fields) for r in records]


def _lookup(doc, path):
    cur = doc
    for part in path[2:].replace('["1h"]', ".1h").replace("[0]", ".0").split("."):
        if isinstance(cur, list) and part.isdigit():
            if int(part) >= len(cur):
                return _MISSING
            cur = cur[int(part)]
        elif isinstance(cur, dict) and part in cur:
            cur = cur[part]
        else:
            return _MISSING
    return cur


def _judge_weather(doc):
    values = {}
    for name, path, kind, required in WEATHER_FIELDS:
        got = _lookup(doc, path)
        if got is _MISSING and required:
            return "missing_field", []
        values[name] = None if got is _MISSING else got
    for name, _, kind, _ in WEATHER_FIELDS:
        if not _fits(values[name], kind):
            return "bad_type", []
    return None, [tuple(_convert(values[name], kind) for name, _, kind, _ in WEATHER_FIELDS)]
