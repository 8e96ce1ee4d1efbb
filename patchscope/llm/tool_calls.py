"""Linking tool calls to their results in chat transcripts.

Calls and results are joined by identifier, put in an order in which every
call follows the calls whose results it uses (sort a chat by position, turn), checked against the tools'
schemas, and written as canonical JSON. Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.llm.shared import stored

#: Argument types a schema can name and the types that JSON values have.
JSON_TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "object": "^OBJECT.*$",
    "array": "^ARRAY.*$",
}


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no white space; null if it is not valid."""
    return F.to_json(F.try_parse_json(text))


def call_depths(calls: DataFrame) -> DataFrame:
    """``chat``, ``call_id`` and ``depth``: how many calls must come before.

    ``calls`` has ``chat``, ``call_id`` and ``after`` (the call whose result
    it uses, or null), one row per call. Each round doubles the distance over
    which a call knows its predecessors, so a chain of n calls takes log n
    rounds. Calls in a circle, and those that follow one, have a null depth.
    """
    known = calls.select("chat", F.col("call_id").alias("up"))
    jumps = calls.join(
        known.withColumnRenamed("up", "after"), ["chat", "after"], "left_semi"
    ).select("chat", "call_id", F.col("after").alias("up"))
    jumps = calls.select("chat", "call_id").join(jumps, ["chat", "call_id"], "left").select(
        "chat", "call_id", "up", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("depth")
    )
    jumps = stored(jumps, "call-order")
    longest = calls.groupBy("chat").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= longest and not jumps.where("up is not null").isEmpty():
        above = jumps.select("chat", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        jumps = stored(
            jumps.join(above, ["chat", "up"], "left").select(
                "chat", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "call-order",
        )
        reach *= 2
    return jumps.select("chat", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's ``map<string, variant>`` of arguments.

    ``parameters`` is an array of ``name``, ``type`` and ``required``. The
    result names missing, mistyped and unknown arguments, in that order.
    """
    names = F.map_keys(arguments)
    missing = F.transform(
        F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["name"])),
        lambda p: F.concat(F.lit("missing "), p["name"]),
    )
    pattern = F.create_map(*(F.lit(part) for item in JSON_TYPES.items() for part in item))
    mistyped = F.transform(
        F.filter(
            parameters,
            lambda p: F.array_contains(names, p["name"])
            & ~F.coalesce(F.regexp_like(F.schema_of_variant(arguments[p["name"]]), pattern[p["type"]]), F.lit(False)),
        ),
        lambda p: F.concat(F.lit("mistyped "), p["name"]),
    )
    unknown = F.transform(
        F.array_sort(F.array_except(names, F.transform(parameters, lambda p: p["name"]))),
        lambda name: F.concat(F.lit("unknown "), name),
    )
    return F.concat(missing, mistyped, unknown)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, or result without one, with place, errors and JSON.

    ``calls`` has ``chat``, ``call_id``, ``turn``, ``name``, ``arguments``
    (JSON text) and ``after``; ``results`` has ``chat``, ``call_id``, ``turn``
    and ``content``; ``tools`` has ``name`` and ``parameters``. Other columns
    are ignored.

    Returns ``chat``, ``call_id``, ``position`` (0 for calls that use no
    result, else one more than the call they use; null in a circle),
    ``turn``, ``n_results``, ``errors`` and ``json``, which holds the call and
    its earliest result with sorted keys. Repeated calls with one identifier
    count once, the earliest. A call with no result, an unknown tool, invalid
    JSON or arguments that break the schema says so in ``errors``. So do
    results that no call has asked for ('no call', one row per identifier, with
    the earliest result's turn) and each call or result without chat or
    identifier ('no identifier'); these have a null position.
    """
    has_key = F.col("call_id").isNotNull() & F.col("chat").isNotNull()
    named = calls.where(has_key)
    loose_calls = calls.where(~has_key).select(
        "chat", "call_id", "turn", "name", "arguments", "after", F.lit(True).alias("called")
    )
    loose_results = results.where(~has_key).select(
        "chat", "call_id", F.struct("turn", "content").alias("result"), F.lit(1).cast("long").alias("n_results")
    )
    first = named.groupBy("chat", "call_id").agg(
        F.min(F.struct("turn", "name", "arguments", "after")).alias("call")
    )
    calls = stored(first.select("chat", "call_id", "call.*"), "calls")
    answers = results.where(has_key).groupBy("chat", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("result"), F.count("*").alias("n_results")
    )
    schemas = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    linked = (
        calls.withColumn("called", F.lit(True))
        .join(call_depths(calls), ["chat", "call_id"])
        .join(answers, ["chat", "call_id"], "full")
        .unionByName(loose_calls, allowMissingColumns=True)
        .unionByName(loose_results, allowMissingColumns=True)
        .join(schemas, "name", "left")
    )
    checked = linked.withColumn(
        "given", F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string, variant>")
    )
    errors = (
        F.when(F.col("called").isNull(), F.array().cast("array<string>"))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("invalid arguments")))
        .otherwise(argument_errors(F.col("given"), F.col("parameters")))
    )
    unmatched = (
        F.when(~has_key, F.array(F.lit("no identifier")))
        .when(F.col("called").isNull(), F.array(F.lit("no call")))
        .when(F.col("n_results").isNull(), F.array(F.lit("no result")))
        .otherwise(F.array().cast("array<string>"))
    )
    line = F.to_json(
        F.struct(
            F.coalesce(canonical_json(F.col("arguments")), F.col("arguments")).alias("arguments"),
            F.col("call_id").alias("id"),
            F.col("name"),
            F.col("result.content").alias("result"),
        )
    )
    return checked.select(
        "chat",
        "call_id",
        F.col("depth").alias("position"),
        F.when(F.col("called").isNull(), F.col("result.turn")).otherwise(F.col("turn")).alias("turn"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        F.concat(errors, unmatched).alias("errors"),
        line.alias("json"),
    )
