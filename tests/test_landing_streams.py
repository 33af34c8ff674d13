"""Streams over landing files: any order of the files, and a restart, give the same result."""

import datetime as dt
import random

import pytest

from vintage.compare import normalize
from vintage.streaming import export_lag, silence

SCHEMA = "city string, obs_time timestamp_ntz, payload string, ingested_at timestamp_ntz, landing_file string"
T0 = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def batches():
    """Made-up landing batches: stations that stop for a while, repeated rows, late stamps."""
    rng = random.Random(4)
    rows = []
    for city in "ABCDE":
        at = T0
        for _ in range(60):
            at += dt.timedelta(hours=rng.choice([1, 12, 24, 35, 36, 37, 80]), seconds=rng.choice([0, 0, 1]))
            rows.append((city, T0, "{}", at))
    rng.shuffle(rows)
    names = ["/x/batch_20200301T080000.parquet", "/x/batch_20200115T000001.parquet", "/x/batch_20200230T000000.parquet", "/x/other"]
    out = [[(*row, rng.choice(names)) for row in rows[i : i + 40]] for i in range(0, len(rows), 40)]
    out[0] += out[0][:9]
    return out


def _silences(rows):
    stamps = {}
    for city, _, _, at, _ in rows:
        stamps.setdefault(city, set()).add(at)
    newest, out = max(max(s) for s in stamps.values()), []
    for city, found in stamps.items():
        found = sorted(found)
        for a, b in zip(found, [*found[1:], None]):
            if (b or newest) - a > dt.timedelta(hours=36):
                out.append((city, a, b, ((b or newest) - a).total_seconds() / 3600))
    return out


def _lags(rows):
    out = []
    for name in {r[4] for r in rows}:
        at = {"/x/batch_20200301T080000.parquet": dt.datetime(2020, 3, 1, 8), "/x/batch_20200115T000001.parquet": dt.datetime(2020, 1, 15, 0, 0, 1)}.get(name)
        mine = sorted((at - r[3]).total_seconds() if at else 0 for r in rows if r[4] == name)
        n = len(mine)
        if at is None:
            out.append((name, None, n, 0, None, None, None))
        else:
            out.append((name, at, n, sum(d < 0 for d in mine), mine[-(-50 * n // 100) - 1], mine[-(-95 * n // 100) - 1], mine[-1]))
    return out


@pytest.mark.parametrize("order", [1, -1])
def test_files_in_any_order_with_restarts(spark, tmp_path, batches, order):
    landing, late = f"{tmp_path}/landing", batches[::order]
    told = []
    for i, batch in enumerate(late):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i % 3 and i < len(late) - 1:
            continue  # some files arrive together
        found = silence.watch(spark, landing, f"{tmp_path}/silence", max_files_per_trigger=1)
        counts = export_lag.count_stamps(spark, landing, f"{tmp_path}/lag")
        seen = [row for part in late[: i + 1] for row in part]
        assert normalize(map(tuple, found.collect())) == normalize(_silences(seen))
        assert normalize(map(tuple, export_lag.export_lags(counts).collect())) == normalize(_lags(seen))
        told.append({(r.city, r.silent_from) for r in found.where("resumed_at IS NULL").collect()})
    # Every silence that lasted when it was looked for was reported, and none twice.
    alarms = [(r.city, r.silent_from) for r in spark.read.parquet(f"{tmp_path}/silence/alarms").collect()]
    assert len(alarms) == len(set(alarms)) and set().union(*told) <= set(alarms)
