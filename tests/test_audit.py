import datetime as dt
import random

from vintage.operators.audit import revision_deltas
from vintage.schemas import LANDING
from tests import brute


def test_deltas_across_arrival_hours(spark):
    rnd = random.Random(11)
    hour = dt.datetime(2025, 1, 1, 0)
    rows = []
    for i in range(300):
        at = hour + dt.timedelta(minutes=rnd.randrange(0, 60 * 30))
        temp = rnd.choice(["1.0", "2.5", "null", '"NaN"', "-3.0"])
        rows.append(("Hot (ZHOT)", hour, '{"temperature_2m": %s}' % temp, at, "f"))
    # Equal stamps with different payloads, and whole repeats.
    rows += [("Hot (ZHOT)", hour, '{"temperature_2m": 9.0}', rows[0][3], "f")] * 3
    rows += [("Cold (ZCLD)", hour, '{"temperature_2m": 1.0}', hour, "f")]
    df = spark.createDataFrame([r[:4] for r in rows], LANDING)
    got = {(r["city"], r["ingested_at"], r["payload"]): (r["prev_ingested_at"], r["temp_delta"]) for r in revision_deltas(df).collect()}
    want = {}
    by_key = {}
    for r in set(r[:4] for r in rows):
        by_key.setdefault((r[0], r[1]), []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: (r[3], r[2]))
        for prev, cur in zip(versions, versions[1:]):
            a, b = brute.parse_metric(cur[2], "temperature_2m"), brute.parse_metric(prev[2], "temperature_2m")
            want[(cur[0], cur[3], cur[2])] = (prev[3], None if a is None or b is None else a - b)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and brute.same(got[k][1], want[k][1]), k
