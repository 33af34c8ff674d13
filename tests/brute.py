"""Plain-Python versions of the jobs that have no SQL statement, written straight
from their rules, row by row.  They read the small tables into memory."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

KEYS4 = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]
HOUR = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _hour(t):
    if not isinstance(t, str) or not HOUR.match(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def _strict_json(text):
    def bad_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=bad_constant)


def decode(resp):
    """(ok, hourly dict or None)."""
    if resp["http_status"] != 200 or resp["body"] is None:
        return False, None
    try:
        body = _strict_json(resp["body"])
    except ValueError:
        return False, None
    if not isinstance(body, dict) or not isinstance(body.get("hourly"), dict):
        return False, None
    return True, body["hourly"]


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def unzip(resp):
    """Rows (obs_time, values) of one response, or None when it fails."""
    ok, hourly = decode(resp)
    if not ok:
        return None
    times = hourly.get("time")
    if not isinstance(times, list):
        return []
    parsed = [_hour(t) for t in times]
    if any(p is None for p in parsed):
        return None
    arrays = [hourly.get(k) for k in KEYS4]
    out = []
    for i, t in enumerate(parsed):
        if t > resp["requested_at"]:
            continue
        if any(not isinstance(a, list) or i >= len(a) for a in arrays):
            return None
        out.append((t, tuple(_num(a[i]) for a in arrays)))
    return out


def station_ok(resp, stations):
    loc = stations.get(resp["city"])
    return loc is not None and loc[0] is not None and loc[1] is not None and len(resp["city"]) <= 64


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def same_values(x, y):
    return all(same(a, b) for a, b in zip(x, y))


def replay(history):
    """history: list of (values, stamp, payload) in apply order; returns the final
    (values, stamp, payload) after successive change-aware upserts."""
    cur = None
    for values, stamp, payload in history:
        if cur is None:
            cur = (values, stamp, payload)
        elif same_values(values, cur[0]):
            cur = (values, cur[1], payload)
        else:
            cur = (values, stamp, payload)
    return cur


def parse_metric(payload, key):
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or key not in obj:
        return None
    v = obj[key]
    if isinstance(v, str):
        return float("nan") if v == "NaN" else None
    return _num(v)


def payload_class(payload):
    try:
        obj = _strict_json(payload)
    except (ValueError, TypeError):
        return "invalid json"
    if not isinstance(obj, dict):
        return "not an object"
    if any(k not in obj for k in KEYS4):
        return "missing key"
    if any(not (obj[k] is None or _num(obj[k]) is not None) for k in KEYS4):
        return "not a number"
    if any(k not in KEYS4 for k in obj):
        return "extra key"
    return "ok"
