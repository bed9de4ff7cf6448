"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results meet by their identifier.  A call may build on the result
of an earlier one; `step` orders the messages so that every call follows
what it builds on, however scrambled the log is.  Arguments are checked
against the tools' schemas.  All of it is built-in functions and joins, and
nothing gathers a conversation in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALL = ["conv_id", "call_id"]
#: JSON types of a schema, and how they show in a variant's own schema.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
         "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def _depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls each one builds on, in a line.

    Each round doubles how far a call looks back, so a line of n calls takes
    log2(n) rounds.  Calls that build on each other in a circle never reach
    an end; their depth is null.
    """
    known = calls.select("conv_id", F.col("call_id").alias("_after"), F.lit(True).alias("_known"))
    state = (calls.select(*CALL, F.col("after_id").alias("_after")).join(known, ["conv_id", "_after"], "left")
             .select(*CALL, F.when(F.col("_known"), F.col("_after")).alias("up"),
                     F.when(F.col("_known"), 1).otherwise(0).cast("bigint").alias("depth"))).checkpoint()
    waiting, reach = state.where(F.col("up").isNotNull()).count(), 1
    total = waiting
    while waiting and reach <= 2 * total:
        ahead = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"),
                             F.col("depth").alias("_depth"))
        state = (state.join(ahead, ["conv_id", "up"], "left")
                 .select(*CALL, F.col("_up").alias("up"),
                         (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"))).checkpoint()
        waiting, reach = state.where(F.col("up").isNotNull()).count(), 2 * reach
    return state.select(*CALL, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _problems(arguments: Column) -> Column:
    """What is wrong with the arguments, given `parameters` of the tool's schema."""
    value = F.try_parse_json(arguments)
    # By name, not by path, so that a name may hold any characters.
    kinds = F.transform_values(F.try_variant_get(value, F.lit("$"), "map<string,variant>"),
                               lambda _, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")))

    def check(parameter: Column) -> Column:
        kind = F.element_at(kinds, parameter["name"])
        allowed = F.element_at(F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair)), parameter["type"])
        return (F.when(kind.isNull() & parameter["required"], F.concat(F.lit("missing "), parameter["name"]))
                .when(kind.isNotNull() & ~F.coalesce(F.rlike(kind, F.concat(F.lit("^("), allowed, F.lit(")$"))),
                                                     F.lit(False)),
                      F.concat(F.lit("wrong type of "), parameter["name"])))

    names = F.array_distinct(F.transform("parameters", lambda p: p["name"]))
    extra = F.transform(F.array_except(F.json_object_keys(arguments), names),
                        lambda name: F.concat(F.lit("unknown "), name))
    found = F.concat(F.filter(F.transform("parameters", check), lambda p: p.isNotNull()), extra)
    return (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
            .when(F.coalesce(~F.schema_of_variant(value).startswith("OBJECT"), F.lit(True)),
                  F.array(F.lit("arguments are no JSON object")))
            .otherwise(found))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """A row per call and per linked result: conv_id, call_id, part, step, problems, json.

    calls: conv_id, turn, call_id, tool, arguments (JSON text), after_id
    (the call it builds on, or null).  results: conv_id, turn, call_id,
    content.  schemas: tool, parameters as an array of (name, type,
    required) structs.  Other columns are not used.

    Within a conversation, (step, turn, call_id) is a topological order:
    calls have even steps, their results the next odd one.  `step` is null
    for calls that build on each other in a circle.  `problems` lists what
    the schema forbids, `no result` and `circular` included; it is empty for
    a valid call, and for results.  `json` has sorted keys and no blanks;
    arguments that are no JSON object stay as text.

    A repeated call or result counts once, the one of the earliest turn.  Of
    several schemas for one tool the first by its parameters counts.
    Calls without conversation or identifier cannot be linked and come back
    with the problem `no identifier` and a null step; results that no call
    asked for are left out, for a chat must not hold them.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    body = F.struct("turn", "tool", "arguments", "after_id")
    once = calls.where(named).groupBy(*CALL).agg(F.min(body).alias("m")).select(*CALL, "m.*").checkpoint()
    replies = (results.where(named).groupBy(*CALL).agg(F.min(F.struct("turn", "content")).alias("reply")))
    loose = calls.where(~named).select(*CALL, body.alias("m")).select(*CALL, "m.*")
    once_each = schemas.groupBy("tool").agg(F.min("parameters").alias("parameters"))
    linked = (once.join(replies, CALL, "left").join(_depths(once), CALL)
              .unionByName(loose, allowMissingColumns=True).join(once_each, "tool", "left"))
    value = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    arguments = F.when(is_object, F.to_json(value)).otherwise(F.to_json(F.struct(F.col("arguments").alias("text"))))
    more = F.filter(F.array(F.when(~named, "no identifier"), F.when(named & F.col("reply").isNull(), "no result"),
                            F.when(named & F.col("depth").isNull(), "circular")), lambda p: p.isNotNull())
    ignored = {"ignoreNullFields": "false"}
    call = F.struct(
        F.lit("call").alias("part"), (2 * F.col("depth")).alias("step"), F.col("turn"),
        F.concat(_problems(F.col("arguments")), more).alias("problems"),
        F.concat(F.lit('{"arguments":'), arguments, F.lit(","),
                 F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), "tool"), ignored), 2, 1 << 30)).alias("json"))
    reply = F.struct(
        F.lit("result").alias("part"), (2 * F.col("depth") + 1).alias("step"), F.col("reply")["turn"].alias("turn"),
        F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.col("reply")["content"].alias("content"), F.col("call_id").alias("id")), ignored).alias("json"))
    both = F.when(F.col("reply").isNull(), F.array(call)).otherwise(F.array(call, reply))
    return linked.select(*CALL, F.explode(both).alias("m")).select(*CALL, "m.*")
