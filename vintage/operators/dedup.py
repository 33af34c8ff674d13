"""Newest version per key.

The winner of each key is the row with the greatest version, ties broken by the
given tie-break columns; NULL versions rank last.  It is an arg-max aggregate,
``max(struct(version, tiebreak..., rest...))``, so Spark collapses every key on
the map side before the shuffle (partial aggregation).  A key that holds a third
of all rows therefore ships at most one row per map task, not all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions.payload import with_metrics
from vintage.schemas import SILVER_METRICS


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct key: the row with the greatest ``(version, *tiebreak)``.

    Struct ordering puts NULL below every value, so a NULL version loses to any
    stamp.  Whole repeated rows count once, and columns keep their order.
    """
    order = [version, *tiebreak]
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *[F.col(c) for c in keys], *[F.col(f"_w.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)


def latest_readings(landed: DataFrame) -> DataFrame:
    """Typed newest version of every reading from a version log
    (``city, obs_time, payload, ingested_at, ...``).

    Per ``(city, obs_time)`` the greatest ``ingested_at`` wins and ties go to the
    greatest payload text (code-point order).  Only the winners are parsed.
    """
    newest = newest_per_key(
        landed.select("city", "obs_time", "payload", "ingested_at"),
        ["city", "obs_time"],
        "ingested_at",
        ["payload"],
    )
    return with_metrics(newest).select("city", "obs_time", *SILVER_METRICS, "ingested_at")


def parse_versions(landed: DataFrame) -> DataFrame:
    """Every version typed: the four metrics from the payload, lineage dropped."""
    return with_metrics(landed.select("city", "obs_time", "payload", "ingested_at")).select(
        "city", "obs_time", *SILVER_METRICS, "ingested_at"
    )
