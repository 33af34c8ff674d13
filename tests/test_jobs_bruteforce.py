"""Jobs without a SQL statement, against plain-Python versions of their rules."""

import math
from collections import Counter, defaultdict

import pytest

from tests import brute
from vintage.jobs import fetch, landing, silver


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_unzip_series(spark, base):
    want = Counter()
    for r in brute.table(base, "api_responses"):
        rows = brute.unzip(r)
        for t, values in rows or []:
            want[(r["response_id"], t, *("nan" if v is not None and math.isnan(v) else v for v in values))] += 1
    got = Counter(
        (x["response_id"], x["obs_time"], *[x[k] for k in brute.KEYS4]) for x in fetch.unzip_series(spark, base).collect()
    )
    assert got == want


def test_parse_responses(spark, base):
    want = {}
    for r in brute.table(base, "api_responses"):
        ok, hourly = brute.decode(r)
        err = None if ok else ("timeout" if r["http_status"] is None else f"http {r['http_status']}" if r["http_status"] != 200 else "bad body")
        n = len(hourly["time"]) if ok and isinstance(hourly.get("time"), list) else None
        want[r["response_id"]] = (ok, err, n)
    got = {x["response_id"]: (x["ok"], x["error"], x["n_time"]) for x in fetch.parse_responses(spark, base).collect()}
    assert got == want


def test_extract_status(spark, base):
    stations = {r["city"]: (r["latitude"], r["longitude"]) for r in brute.table(base, "locations")}
    responses = brute.table(base, "api_responses")
    want = {}
    failed_days = set()
    for r in responses:
        rows = brute.unzip(r)
        failed = rows is None or not brute.station_ok(r, stations)
        want[r["response_id"]] = [failed, 0 if failed else len(rows)]
        if failed:
            failed_days.add(r["requested_at"].date())
    for r in responses:
        want[r["response_id"]].append(r["requested_at"].date() in failed_days)
    got = {x["response_id"]: [x["failed"], x["rows"], x["any_failed"]] for x in fetch.extract_status(spark, base).collect()}
    assert got == want


def test_staging_replay_history(spark, base):
    stations = {r["city"]: (r["latitude"], r["longitude"]) for r in brute.table(base, "locations")}
    history = defaultdict(list)
    for r in sorted(brute.table(base, "api_responses"), key=lambda r: (r["requested_at"], r["response_id"])):
        rows = brute.unzip(r)
        if rows is None or not brute.station_ok(r, stations):
            continue
        for t, values in rows:
            history[(r["city"], t)].append((values, r["requested_at"], None))
    want = {k: brute.replay(v)[:2] for k, v in history.items()}
    got = {(x["city"], x["obs_time"]): (tuple(x[k] for k in brute.KEYS4), x["ingested_at"]) for x in fetch.staging_replay_history(spark, base).collect()}
    assert set(got) == set(want)
    for k in want:
        assert brute.same_values(got[k][0], want[k][0]) and got[k][1] == want[k][1], k


def test_extract_and_stage(spark, base):
    stations = {r["city"]: (r["latitude"], r["longitude"]) for r in brute.table(base, "locations")}
    staged = {(r["city"], r["obs_time"]): r for r in brute.table(base, "staged_readings")}
    state = {k: (tuple(brute.parse_metric(r["payload"], m) for m in brute.KEYS4), r["ingested_at"]) for k, r in staged.items()}
    day = [r for r in brute.table(base, "api_responses") if r["requested_at"].date().isoformat() == fetch.RUN_DAY]
    for r in sorted(day, key=lambda r: (r["requested_at"], r["response_id"])):
        rows = brute.unzip(r)
        if rows is None or not brute.station_ok(r, stations):
            continue
        for t, values in rows:
            k = (r["city"], t)
            if k not in state or not brute.same_values(values, state[k][0]):
                state[k] = (values, r["requested_at"])
            else:
                state[k] = (values, state[k][1])
    got = {}
    for x in fetch.extract_and_stage(spark, base).collect():
        got[(x["city"], x["obs_time"])] = (tuple(brute.parse_metric(x["payload"], m) for m in brute.KEYS4), x["ingested_at"])
    assert set(got) == set(state)
    for k in state:
        assert brute.same_values(got[k][0], state[k][0]) and got[k][1] == state[k][1], k


def test_staging_upsert(spark, base):
    landed = brute.table(base, "landed_readings")
    last = max(r["landing_file"] for r in landed)
    batch = {}
    for r in landed:
        if r["landing_file"] != last or r["city"] is None or r["obs_time"] is None or len(r["city"]) > 64:
            continue
        k = (r["city"], r["obs_time"])
        if k not in batch or (r["ingested_at"], r["payload"]) > (batch[k]["ingested_at"], batch[k]["payload"]):
            batch[k] = r
    run = brute.dt.datetime.fromisoformat(fetch.STAGING_RUN_TS)
    want = {(r["city"], r["obs_time"]): (r["payload"], r["ingested_at"]) for r in brute.table(base, "staged_readings")}
    for k, r in batch.items():
        if k not in want:
            want[k] = (r["payload"], run)
        else:
            old = tuple(brute.parse_metric(want[k][0], m) for m in brute.KEYS4)
            new = tuple(brute.parse_metric(r["payload"], m) for m in brute.KEYS4)
            want[k] = (r["payload"], want[k][1] if brute.same_values(old, new) else run)
    got = {(x["city"], x["obs_time"]): (x["payload"], x["ingested_at"]) for x in fetch.staging_upsert(spark, base).collect()}
    assert got == want


def test_merge_batches_in_order(spark, base):
    cols = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    silver_rows = brute.table(base, "silver_readings")
    keyed = {}
    loose = []
    for r in silver_rows:
        if r["city"] is None or r["obs_time"] is None:
            loose.append(r)
        else:
            keyed.setdefault((r["city"], r["obs_time"]), []).append(r)
    by_file = defaultdict(dict)
    for r in brute.table(base, "landed_readings"):
        k = (r["city"], r["obs_time"])
        best = by_file[r["landing_file"]].get(k)
        if best is None or (r["ingested_at"], r["payload"]) > (best["ingested_at"], best["payload"]):
            by_file[r["landing_file"]][k] = r
    for f in sorted(by_file):
        for k, r in by_file[f].items():
            row = {"city": k[0], "obs_time": k[1], "ingested_at": r["ingested_at"]}
            for key, c in zip(brute.KEYS4, cols):
                row[c] = brute.parse_metric(r["payload"], key)
            if k not in keyed:
                keyed[k] = [row]
            else:
                keyed[k] = [row if t["ingested_at"] is not None and r["ingested_at"] > t["ingested_at"] else t for t in keyed[k]]

    def norm(r):
        return (r["city"], r["obs_time"], *["nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in cols], r["ingested_at"])

    want = Counter(norm(r) for rows in keyed.values() for r in rows) + Counter(norm(r) for r in loose)
    got = Counter(norm(r.asDict()) for r in silver.merge_batches_in_order(spark, base).collect())
    assert got == want


def test_payload_anomalies(spark, base):
    rows, readings = Counter(), defaultdict(set)
    for r in brute.table(base, "landed_readings"):
        c = brute.payload_class(r["payload"])
        rows[c] += 1
        readings[c].add((r["city"], r["obs_time"]))
    want = {c: (n, len(readings[c])) for c, n in rows.items()}
    got = {x["anomaly"]: (x["rows"], x["readings"]) for x in landing.payload_anomalies(spark, base).collect()}
    assert got == want


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_quantiles_within_bounds(spark, base):
    newest = {}
    for r in brute.table(base, "landed_readings"):
        k = (r["city"], r["obs_time"])
        if k not in newest or (r["ingested_at"], r["payload"]) > (newest[k]["ingested_at"], newest[k]["payload"]):
            newest[k] = r
    days = defaultdict(list)
    for (city, t), r in newest.items():
        v = brute.parse_metric(r["payload"], "temperature_2m")
        days[(city, t.date())]
        if v is not None and not math.isnan(v):
            days[(city, t.date())].append(v)
    got = {(x["city"], x["obs_date"]): x for x in landing.approx_daily_temperature_quantiles(spark, base).collect()}
    assert set(got) == set(days)
    for k, values in days.items():
        x = got[k]
        assert x["n"] == len(values)
        for q, col in [(0.1, "p10_temp_c"), (0.5, "p50_temp_c"), (0.9, "p90_temp_c")]:
            assert (x[col] is None) if not values else _rank_ok(values, x[col], q), (k, col)


def test_approx_lag_distinct_and_heavy(spark, base):
    landed = brute.table(base, "landed_readings")
    lags = defaultdict(list)
    for r in landed:
        lags[r["city"]].append((r["ingested_at"] - r["obs_time"]).total_seconds() / 3600)
    for x in landing.approx_arrival_lag_quantiles(spark, base).collect():
        values = lags[x["city"]]
        assert x["n"] == len(values)
        for q, col in [(0.5, "p50_lag_h"), (0.9, "p90_lag_h"), (0.99, "p99_lag_h")]:
            assert any(abs(x[col] - v) < 1e-9 for v in values)
            below = sum(1 for v in values if v < x[col] - 1e-9)
            at = sum(1 for v in values if v <= x[col] + 1e-9)
            assert below <= q * len(values) + 0.01 * len(values) and at >= q * len(values) - 0.01 * len(values)
    per_file = defaultdict(list)
    for r in landed:
        per_file[r["landing_file"]].append((r["city"], r["obs_time"]))
    for x in landing.approx_distinct_readings_per_file(spark, base).collect():
        exact = len(set(per_file[x["landing_file"]]))
        assert x["rows"] == len(per_file[x["landing_file"]])
        assert abs(x["approx_readings"] - exact) <= 0.05 * exact and x["approx_readings"] <= x["rows"]
    counts = Counter(r["city"] for r in landed)
    n = len(landed)
    got = {x["city"]: x["approx_rows"] for x in landing.approx_heavy_stations(spark, base).collect()}
    for city, c in counts.items():
        if c > 0.02 * n:
            assert city in got
        if c < 0.01 * n:
            assert city not in got
    for city, c in got.items():
        assert abs(c - counts[city]) <= 0.001 * n
