"""Link tool calls of conversations with their results and write them as canonical JSON.

Calls and results are joined by identifier. A call may follow from an earlier
one (``parent_id``); calls are put in an order in which each stands after its parent.
Arguments are checked against the tool's schema. Everything runs as Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import running_totals, stored

#: Parameters of a tool, as in ``{"name": "limit", "kind": "BIGINT", "required": True}``; kinds are Spark's names for JSON types.
SCHEMA = "tool string, parameters array<struct<name:string,kind:string,required:boolean>>"


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls stand above each call; null in a cycle and below one.

    Each round doubles how far a call looks up, so a chain of n calls takes log n rounds.
    A parent that is no call of the conversation counts as none.
    """
    keys = calls.select("conv_id", "call_id").distinct()
    parents = calls.groupBy("conv_id", "call_id").agg(F.min("parent_id").alias("up"))
    known = keys.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known"))
    state = stored(parents.join(known, ["conv_id", "up"], "left").select(
        "conv_id", "call_id", F.when(F.col("known"), F.col("up")).alias("up"), F.when(F.col("known"), 1).otherwise(0).alias("depth")), "depths")
    reach, most = 1, calls.count()
    while reach <= most and not state.filter("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = stored(state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, in conversation order, and one for each result that no call takes.

    ``calls`` has (conv_id, call_id, parent_id, tool, arguments as JSON text), ``results`` has (conv_id,
    call_id, place, content; smaller places come first), ``schemas`` has a row per tool as in ``SCHEMA``. Returns conv_id, ``position``
    (from 0; parents first, then calls of a cycle, then results), call_id, ``status`` and ``line``.
    The status of a call is the first that applies: ``cycle``, ``unknown tool``, ``invalid json``, ``invalid arguments``,
    ``no result``, ``ok``. A call takes its first result; the others are ``further result``, and those without a call ``no call``.
    ``line`` is JSON with sorted keys and no spare white space; arguments that cannot be read stay
    text. Rows without conv_id or call_id are left out; repeated calls stay, each with the result.
    """
    known = "conv_id is not null and call_id is not null"
    keys = ["conv_id", "call_id"]
    calls = calls.filter(known)
    results = stored(results.filter(known).select(*keys, F.coalesce("place", F.lit(0)).cast("long").alias("place"), F.coalesce("content", F.lit("")).alias("content"),
                                                  F.monotonically_increasing_id().alias("row")), "results")
    called = calls.select(*keys).distinct().withColumn("called", F.lit(True))
    marked = results.join(called, keys, "left")
    first = results.groupBy(*keys).agg(F.min(F.struct("place", "row")).alias("first")).select(*keys, "first.row")
    taken = stored(marked.filter("called").select("row", "content").join(first, "row"), "taken")
    linked = calls.select(*keys, "parent_id", "tool", "arguments").join(call_depths(calls), keys).join(
        taken.select(*keys, "content"), keys, "left").join(schemas.select("tool", "parameters"), "tool", "left").drop("parent_id")
    left = marked.join(taken.select("row"), "row", "left_anti").select(
        *keys, "content", "place", F.when(F.col("called"), "further result").otherwise("no call").alias("left"))
    linked = linked.unionByName(left, allowMissingColumns=True)
    order = [F.col("conv_id"), F.col("left").isNotNull(), F.col("depth").asc_nulls_last(), F.col("call_id"), F.col("place"), F.col("tool"), F.col("arguments"), F.col("content")]
    ranked = running_totals(linked.withColumn("one", F.lit(1)), order, {"rank": "one"}, "calls")
    begins = ranked.groupBy("conv_id").agg(F.min("rank").alias("begin"))

    read = F.try_parse_json("arguments")
    given = F.map_entries(F.from_json("arguments", "map<string,variant>"))
    wrong = F.exists(given, lambda g: ~F.exists("parameters", lambda p: (p["name"] == g["key"]) & (p["kind"] == F.schema_of_variant(g["value"]))))
    lacking = F.exists("parameters", lambda p: p["required"] & ~F.exists(given, lambda g: g["key"] == p["name"]))
    is_object = F.coalesce(F.schema_of_variant(read).startswith("OBJECT"), F.lit(False))
    status = (F.when(F.col("left").isNotNull(), F.col("left")).when(F.col("depth").isNull(), "cycle").when(F.col("parameters").isNull(), "unknown tool").when(~is_object, "invalid json")
              .when(F.coalesce(wrong | lacking, F.lit(True)), "invalid arguments").when(F.col("content").isNull(), "no result").otherwise("ok"))
    # Keys in alphabetic order; those within the arguments are sorted by the variant.
    text = lambda name, c: F.concat(F.lit(f'"{name}":'), F.coalesce(F.to_json(F.to_variant_object(F.array(c))).substr(F.lit(2), F.length(F.to_json(F.to_variant_object(F.array(c)))) - 2), F.lit("null")))
    arguments = F.concat(F.lit('"arguments":'), F.when(is_object, F.to_json(read)).otherwise(F.regexp_replace(text("", F.col("arguments")), '^"":', "")))
    of_call = F.col("left").isNull()
    line = F.concat(F.lit("{"), F.concat_ws(",", F.when(of_call, arguments), text("id", F.col("call_id")), F.when(of_call, text("name", F.col("tool"))),
                                            text("result", F.col("content"))), F.lit("}"))
    return ranked.join(begins, "conv_id").select(
        "conv_id", (F.col("rank") - F.col("begin")).alias("position"), "call_id", status.alias("status"), line.alias("line"))
