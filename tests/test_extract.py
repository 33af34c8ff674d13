import datetime as dt
import json

from vintage.operators import extract
from vintage.schemas import PAYLOAD_KEYS

AS_OF = dt.datetime(2024, 1, 1, 12, 0)
SCHEMA = "response_id bigint, city string, requested_at timestamp_ntz, http_status int, body string"


def _body(times, **arrays):
    hourly = {"time": times}
    for k in PAYLOAD_KEYS:
        if k in arrays:
            if arrays[k] is not None:
                hourly[k] = arrays[k]
        else:
            hourly[k] = [{"temperature_2m": -3.5, "relative_humidity_2m": 77.0, "precipitation": 0.4, "wind_speed_10m": 22.5}[k]] * len(times)
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": hourly})


def _responses(spark, bodies, status=200):
    rows = [(i, f"City{i}", AS_OF, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def _unzip(spark, bodies):
    df = extract.unzip_series(extract.decode_responses(_responses(spark, bodies)))
    return df.orderBy("response_id", "obs_time").collect()


def test_a_two_day_series_is_cut_at_the_request(spark):
    days = [dt.datetime(2025, 2, 10) + dt.timedelta(hours=h) for h in range(48)]
    body = _body([f"{t:%Y-%m-%dT%H:%M}" for t in days], wind_speed_10m=[h / 4 for h in range(48)])
    asked = [dt.datetime(2025, 2, 11, 6, 59), dt.datetime(2025, 2, 11, 7), dt.datetime(2025, 2, 9, 23, 30)]
    responses = spark.createDataFrame([(i, "Fenby", at, 200, body) for i, at in enumerate(asked)], SCHEMA)
    decoded = extract.decode_responses(responses)
    for cut, keep in ((extract.unzip_series, lambda t, at: t <= at), (extract.forecast_hours, lambda t, at: t > at)):
        rows = cut(decoded).collect()
        expected = {(i, t, h / 4) for i, at in enumerate(asked) for h, t in enumerate(days) if keep(t, at)}
        assert {(r["response_id"], r["obs_time"], r["wind_speed_10m"]) for r in rows} == expected
        assert len(rows) == len(expected)


def test_payload_holds_the_metrics_and_nothing_else(spark):
    body = _body(["2024-01-01T03:00"], precipitation=[None], relative_humidity_2m=[81])
    rows = extract.with_payload(extract.unzip_series(extract.decode_responses(_responses(spark, [body]))))
    payload = json.loads(rows.first()["payload"])
    assert sorted(payload) == sorted(PAYLOAD_KEYS)
    assert (payload["precipitation"], payload["relative_humidity_2m"]) == (None, 81)


def test_edge_cases(spark):
    bodies = [
        _body(["2024-01-01T12:00"], temperature_2m=[1]),  # equal to the cut-off: kept
        _body([], temperature_2m=[]),  # nothing, no error
        _body(["2024-01-01T10:00"], temperature_2m=[None]),  # null value kept
        _body(["2024-01-01T10:00"], temperature_2m=[1, 2]),  # extra value ignored
        _body(["2024-01-01T10:00", "2024-01-01T14:00"], temperature_2m=[1]),  # missing value is for a future hour
        _body(["2024-01-01T10:00", "2024-01-01T11:00"], temperature_2m=[1]),  # too short: the response fails
        _body(["2024-01-01T10:00"], temperature_2m=None),  # metric missing: fails
        _body(["2024-01-01T10:00", "junk"], temperature_2m=[1, 2]),  # malformed time: fails
        _body(["2024-01-01T10:00", "2024-13-01T00:00"]),  # impossible month: fails
        _body(["2024-01-01T10:00", "2024-01-01"]),  # bare date: fails
    ]
    rows = _unzip(spark, bodies)
    got = {}
    for r in rows:
        got.setdefault(r["response_id"], []).append((r["obs_time"].hour, r["temperature_2m"]))
    assert got == {0: [(12, 1.0)], 2: [(10, None)], 3: [(10, 1.0)], 4: [(10, 1.0)]}


def test_status_and_errors(spark):
    rows = [
        (1, "A", AS_OF, None, None),
        (2, "A", AS_OF, 503, '{"error": true, "reason": "busy"}'),
        (3, "A", AS_OF, 200, '{"hourly": {"time": ["2024-01-01T10:00"'),  # truncated body, made up for the test
        (4, "A", AS_OF, 200, '{"latitude": 1}'),
        (5, "A", AS_OF, 200, _body(["2024-01-01T10:00"])),
    ]
    d = extract.decode_responses(spark.createDataFrame(rows, SCHEMA))
    got = {r["response_id"]: (r["ok"], r["error"], r["n_time"]) for r in d.collect()}
    assert got == {1: (False, "timeout", None), 2: (False, "http 503", None), 3: (False, "bad body", None),
                   4: (False, "bad body", None), 5: (True, None, 1)}


def test_requests(spark):
    loc = spark.createDataFrame([("Ærøskøbing (ZZZ)", 1.0, None)], "city string, latitude double, longitude double")
    r = extract.build_requests(loc).first()
    assert r["hourly"] == "temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m"
    assert (r["past_days"], r["forecast_days"], r["timezone"], r["longitude"]) == (1, 1, "UTC", None)
    assert r["city"] == "Ærøskøbing (ZZZ)"


def test_station_failures(spark):
    loc = spark.createDataFrame([("A", 1.0, 2.0), ("B", None, 2.0), ("C" * 65, 1.0, 1.0)], "city string, latitude double, longitude double")
    resp = spark.createDataFrame([(1, "A", AS_OF, 200, "{}"), (2, "B", AS_OF, 200, "{}"), (3, "Z", AS_OF, 200, "{}"), (4, "C" * 65, AS_OF, 200, "{}")], SCHEMA)
    got = {r["response_id"]: r["station_failed"] for r in extract.station_failure(loc, resp).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True}

