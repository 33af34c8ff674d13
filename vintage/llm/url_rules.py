"""URL filters by a sorted sweep over reversed hosts.

Written from the top domain down (``com.example.www.``), a host and all its
subdomains form one interval of keys, and intervals nest or lie apart.  A sweep over
the sorted keys keeps the stack of rules whose interval is open; for a host the stack
is that of the last boundary before it.  The sweep runs in ranges, and each range
starts with the stack that the ranges before it left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.sources.tables import materialize, new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(name: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; hosts below one another share a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: ``at`` and the ``stack`` from there on.

    A rule lies inside those rules whose key is a prefix of its own, at most one per
    label, so no rule is compared with all others.
    """
    entry = F.struct("host", "path", "verdict")
    hosts = rules.groupBy(host_key(F.col("host")).alias("key")).agg(F.sort_array(F.collect_set(entry)).alias("own"))
    labels = F.split(F.col("key"), r"\.")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit("."))
    )
    outer = hosts.select(F.col("key").alias("_outer"), F.col("own").alias("_rules"))
    nested = hosts.select("key", F.explode(prefixes).alias("_outer")).join(outer, "_outer")
    stacks = nested.groupBy("key").agg(
        F.flatten(F.collect_list("_rules")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("_outer") != F.col("key"), F.col("_rules")))).alias("outside"),
    )
    # The slash follows the dot, so this is the first key past all that begin with the rule's.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    opened = stacks.select(F.col("key").alias("at"), F.lit(1).alias("kind"), F.col("inside").alias("stack"))
    return opened.union(stacks.select(end, F.lit(0), "outside"))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` (no repeats) with ``stack``, the rules of its domain and those above it."""
    spark = hosts.sparkSession
    named = hosts.select(host_key(F.col("host")).alias("at"), F.lit(2).alias("kind"), "host")
    events = named.unionByName(_boundaries(rules), allowMissingColumns=True)
    ranged = events.repartitionByRange("at").withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, f"{new_work_dir(spark, 'sweep')}/events", spark)
    order = F.struct("at", "kind")
    last = ranged.groupBy("range").agg(F.max_by("stack", F.when(F.col("kind") < 2, order)).alias("last"))
    before = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("range", F.last("last", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("range").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 2")
    return swept.join(carried, "range").select("host", F.coalesce("stack", "carried").alias("stack"))


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (with ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the path begins with the rule's; the longest fitting rule wins.
    A URL that none fits has a NULL ``rule`` and the ``default`` verdict; so has a
    NULL or malformed URL.  The path rules of one host are held together.
    """
    spark = urls.sparkSession
    given = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    # Packed into one column, the given ones cannot clash with those of the search.
    packed = F.struct(*(F.col(f"`{c}`") for c in given)).alias("given")
    split = urls.select(packed, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    stacks = open_rules(split.select("host").distinct(), rules)
    stacks = materialize(stacks, f"{new_work_dir(spark, 'hosts')}/stacks", spark)
    fitting = F.filter("stack", lambda r: F.col("path").startswith(r["path"]))
    ranked = F.transform(
        fitting,
        lambda r: F.struct(
            F.length(F.concat(r["host"], r["path"])).alias("n"), F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict")
        ),
    )
    best = split.join(stacks, "host", "left").withColumn("_best", F.array_max(ranked))
    return best.select(
        *(F.col("given").getField(c).alias(c) for c in given), "host", "path",
        F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
