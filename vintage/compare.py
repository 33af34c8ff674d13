"""Compare a Spark DataFrame with the result of a DuckDB statement over the same
Parquet tables: both sides become sorted lists of normalized row tuples.

Used by the test suite; small results only (the comparison runs on one machine).
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

from pyspark.sql import DataFrame


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, places: int = 9):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def duckdb_rows(base: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df: DataFrame, base: str, sql: str, places: int = 9, show: int = 5):
    """Return a list of human-readable differences (empty when equal)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(base, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        return problems
    a, b = normalize(srows, places), normalize(drows, places)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:show]
        only_d = [r for r in b if r not in sa][:show]
        problems.append(
            f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {only_s}; only sql {only_d}"
        )
    return problems
