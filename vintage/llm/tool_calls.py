"""Tool calls in chats: linked to their results, ordered, checked and serialised.

A call names a tool, carries JSON arguments and may stem from another call; a result
answers a call by its identifier.  Everything is joins and aggregates keyed by call,
so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.text import let
from vintage.sources.tables import materialize, new_work_dir


def canonical_json(text: Column) -> Column:
    """JSON text with the keys of every object in order and no white space between
    tokens; NULL for NULL or anything but one JSON value."""
    one = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(one, "$[1]", "variant").isNull()
    return F.when(alone, F.to_json(F.try_variant_get(one, "$[0]", "variant")))


def depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``after`` and ``depth`` of every call.

    ``depth`` counts the calls a call stems from; ``after`` is the latest position among
    them and itself.  Ordered by (after, depth, position) every call follows the one it
    stems from, and calls already in order stay where they are.  Pointers double in each
    round, so the rounds grow with the logarithm of the longest chain.  Calls that stem
    from themselves over a circle have a NULL depth; an unknown parent counts as none.
    """
    spark = calls.sparkSession
    folder = new_work_dir(spark, "depths")
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("_known"))
    state = calls.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "call_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"),
        F.col("position").alias("after"), F.when(F.col("_known"), 1).otherwise(0).cast("long").alias("depth"),
    )
    state = materialize(state, f"{folder}/0", spark)
    total = state.count()
    reach, step = 1, 0
    while reach <= total and state.where("up is not null").limit(1).count():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("after").alias("_after"), F.col("depth").alias("_depth"))
        state = state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("_up").alias("up"), F.greatest("after", "_after").alias("after"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
        )
        reach, step = 2 * reach, step + 1
        state = materialize(state, f"{folder}/{step}", spark)
    return state.select("conv_id", "call_id", "after", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with JSON arguments, as a sorted array of short texts.

    ``schema`` is an array of ``(name, type, required)``; types are those of JSON:
    string, number, boolean, array and object.  NULL stands for an unknown tool.
    """
    values = F.from_json(arguments, "map<string, variant>")

    def kind(value: Column) -> Column:
        name = F.schema_of_variant(value)
        return (
            F.when(name == "STRING", "string")
            .when(name == "BOOLEAN", "boolean")
            .when(name.startswith("ARRAY"), "array")
            .when(name.startswith("OBJECT"), "object")
            .when(name == "VOID", "null")
            .otherwise("number")
        )

    def check(kinds: Column) -> Column:
        names = F.map_keys(kinds)
        missing = F.transform(
            F.filter(schema, lambda s: s["required"] & ~F.array_contains(names, s["name"])),
            lambda s: F.concat(F.lit("missing "), s["name"]),
        )
        wrong = F.transform(
            F.filter(schema, lambda s: F.coalesce(F.element_at(kinds, s["name"]) != s["type"], F.lit(False))),
            lambda s: F.concat(F.lit("not a "), s["type"], F.lit(": "), s["name"]),
        )
        extra = F.transform(
            F.array_except(names, F.transform(schema, lambda s: s["name"])), lambda n: F.concat(F.lit("unknown "), n)
        )
        return F.sort_array(F.concat(missing, wrong, extra))

    return (
        F.when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(~F.coalesce(arguments.startswith("{"), F.lit(False)), F.array(F.lit("not an object")))
        .otherwise(let(F.transform_values(values, lambda _, v: kind(v)), check))
    )


def link(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, its place (``after``, ``depth``,
    ``position``), ``problems``, ``n_results`` and ``message``, the canonical JSON.

    ``calls``: conv_id, call_id, parent_id, position, tool, arguments.  ``results``:
    conv_id, call_id, position, content.  ``schemas``: tool, name, type, required.
    A repeated call counts once, at its first position; of several results the first
    is used.  Calls without an identifier or conversation are left out, results
    without a call too.  Several results are counted, never gathered.
    """
    spark = calls.sparkSession
    named = calls.where("conv_id is not null and call_id is not null")
    first = F.min(F.struct("position", "parent_id", "tool", "arguments")).alias("c")
    once = named.groupBy("conv_id", "call_id").agg(first).select("conv_id", "call_id", "c.*")
    once = once.withColumn("arguments", canonical_json(F.col("arguments")))
    once = materialize(once, f"{new_work_dir(spark, 'calls')}/calls", spark)
    answers = results.groupBy("conv_id", "call_id").agg(
        F.count("*").alias("n_results"), F.min(F.struct("position", "content"))["content"].alias("content")
    )
    entry = F.struct("name", "type", F.coalesce("required", F.lit(False)).alias("required"))
    tools = schemas.where("name is not null").groupBy("tool").agg(F.sort_array(F.collect_set(entry)).alias("schema"))
    tools = materialize(tools, f"{new_work_dir(spark, 'tools')}/tools", spark)
    joined = once.join(answers, ["conv_id", "call_id"], "left").join(depths(once), ["conv_id", "call_id"]).join(tools, "tool", "left")
    arguments = F.coalesce("arguments", F.lit("null"))
    fields = [
        ("arguments", arguments), ("id", F.to_json(F.array("call_id"))), ("name", F.to_json(F.array("tool"))),
        ("result", F.to_json(F.array("content"))),
    ]
    parts = [
        F.concat(F.lit(f'"{name}":'), value if name == "arguments" else F.regexp_replace(value, r"(?s)^\[(.*)\]$", "$1"))
        for name, value in fields
    ]
    message = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    return joined.select(
        "conv_id", "call_id", "after", "depth", "position", problems(F.col("arguments"), F.col("schema")).alias("problems"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"), message.alias("message"),
    )
