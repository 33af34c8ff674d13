"""Publishing gold to the serving table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.timeparse import ntz, utc_now
from vintage.operators.merge import upsert_changed
from vintage.schemas import GOLD_VALUES, SERVING, SERVING_COLUMNS, SERVING_KEY
from vintage.sources.buckets import Buckets
from vintage.sources.tables import materialize, new_work_dir


class EmptyGoldError(RuntimeError):
    """Raised when there is nothing to publish."""


def conform(gold: DataFrame) -> DataFrame:
    """The nine serving columns in serving types: fractional values as DOUBLE,
    ``readings`` as INT; NULL stays NULL."""
    types = {f.name: f.dataType for f in SERVING.fields}
    return gold.select(*[F.col(c).cast(types[c]).alias(c) for c in SERVING_COLUMNS])


def require_rows(df: DataFrame, what: str = "gold") -> DataFrame:
    """Refuse an empty table (a cheap check: it reads at most one row)."""
    if df.isEmpty():
        raise EmptyGoldError(f"{what} is empty; nothing to publish")
    return df


def upsert_serving(serving: DataFrame, gold: DataFrame, run_ts) -> DataFrame:
    """Serving after upserting conformed gold rows on (city, obs_date): the source
    wins on every value; ``loaded_at`` moves to ``run_ts`` only where a value
    changed NULL-safely; serving rows without a gold row stay."""
    values = list(GOLD_VALUES) + ["readings"]
    stamp = run_ts if not isinstance(run_ts, (str, dt.datetime)) else ntz(run_ts)
    return upsert_changed(
        serving.select(*SERVING.fieldNames()), conform(gold), list(SERVING_KEY), values, "loaded_at", stamp
    )


def publish(
    spark: SparkSession, gold: DataFrame, serving: Buckets, run_ts: dt.datetime | None = None
) -> tuple[DataFrame, dict]:
    """Upsert gold into the ``serving`` table.  Gold is computed once, into a work folder,
    and compared with serving; only days on which a row is new or changed are rewritten.
    Refuses an empty gold, leaving serving as it was.
    Returns the serving table and a report of rows sent and the serving total."""
    gold = require_rows(materialize(gold, f"{new_work_dir(spark, 'publish')}/gold", spark))
    sent, run_ts = conform(gold), run_ts or utc_now()
    # Rows that serving already has in every value need no write.
    served = serving.read().select(*SERVING_COLUMNS)
    touched = serving.touched_by(sent.subtract(served))
    result = serving.replace(upsert_serving(serving.read(touched), serving.placed_in(sent, touched), run_ts))
    counts = gold.agg(F.count(F.lit(1))).first()[0], result.agg(F.count(F.lit(1))).first()[0]
    return result, {"rows_sent": counts[0], "serving_total": counts[1]}
