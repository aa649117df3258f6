"""Chat formatting: tool calls linked to their results.

Calls and results are joined by conversation and identifier; where a
conversation uses an identifier again, a result belongs to the latest calls
before it, in their order.  A call whose arguments cite another call's result comes after that call.  Arguments are
checked against the tool's schema, and every message becomes one line of
canonical JSON: sorted keys, no spare white space.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from xylem.session import materialize

#: How arguments cite the result of an earlier call: ``{"$result": "ID"}``.
CITES = r'"\$result"\s*:\s*"([^"]+)"'
#: Place of messages without a turn.
FIRST = -(2**63) + 1
_KINDS = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list}


def canonical(value) -> str:
    """JSON that is equal for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problem(arguments: str | None, schema: dict | None) -> str | None:
    """Why ``arguments`` don't fit ``schema``, None if they do.

    ``schema`` has ``properties`` (name: {"type": ...}) and ``required``, as
    in JSON Schema.  A citation of a result fits any type.
    """
    if schema is None:
        return "unknown_tool"
    try:
        given = json.loads(arguments or "")
    except ValueError:
        return "not_json"
    if not isinstance(given, dict):
        return "not_an_object"
    if set(schema.get("required", ())) - given.keys():
        return "missing_argument"
    for name, value in given.items():
        kind = schema.get("properties", {}).get(name, {}).get("type")
        if kind is None:
            return "unknown_argument"
        cited = isinstance(value, dict) and set(value) == {"$result"}
        if not cited and (not isinstance(value, _KINDS[kind]) or isinstance(value, bool) != (kind == "boolean")):
            return "wrong_type"
    return None


def _asked(refs: DataFrame, calls: DataFrame) -> DataFrame:
    """``refs`` (conv_id, id, turn, ...) with ``asked``: the turn of the calls with that id which they mean.

    That is the latest turn up to their own, else the first; NULL if there is no such call.
    """
    turns = calls.filter("conv_id is not null and id is not null").groupBy("conv_id", "id").agg(
        F.sort_array(F.collect_set("turn")).alias("turns"))
    return refs.join(turns, ["conv_id", "id"], "left").withColumn("asked", F.coalesce(
        F.array_max(F.filter("turns", lambda x: x <= F.col("turn"))), F.get("turns", F.lit(0)))).drop("turns")


def call_order(calls: DataFrame) -> DataFrame:
    """(call, step) of each call: 0, or one more than the latest call it cites.

    ``calls`` has call (a number of its own), conv_id, id, turn, nth (its place among the
    calls of that id and turn) and arguments.  Calls on a circle of citations, and those that wait
    for one, get no row.  Citations of calls that don't exist are ignored.
    """
    # A call that cites its own id means an earlier turn's call, if there is one.
    cites = calls.filter("conv_id is not null").select("call", "conv_id", "turn", F.col("id").alias("own"), F.explode(
        F.array_distinct(F.regexp_extract_all("arguments", F.lit(CITES), F.lit(1)))).alias("id")).withColumn(
        "turn", F.when(F.col("id") == F.col("own"), F.col("turn") - 1).otherwise(F.col("turn")))
    cited = calls.filter("nth = 1").select("conv_id", "id", F.col("turn").alias("asked"), F.col("call").alias("on"))
    needs = materialize(_asked(cites, calls).join(cited, ["conv_id", "id", "asked"]).select("call", "on"))
    waiting = needs.select("call").distinct()
    done = calls.select("call").join(waiting, "call", "left_anti").withColumn("step", F.lit(0))
    step = 0
    while not waiting.isEmpty():
        step += 1
        blocked = needs.join(done.select(F.col("call").alias("on")), "on", "left_anti").select("call").distinct()
        ready = materialize(waiting.join(blocked, "call", "left_anti").withColumn("step", F.lit(step)))
        if ready.isEmpty():
            break
        done = done.unionByName(ready)
        waiting = materialize(waiting.join(ready, "call", "left_anti"))
    return done


def format_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One canonical JSON line per message and per tool call, in order.

    ``messages`` has conv_id, turn, role, text, ``calls`` (array of id, name
    and arguments as JSON text) and ``call_id`` (of the call that a tool
    message answers); ``tools`` maps tool names to schemas.  Returns conv_id, turn, step, id,
    status and line; sort a conversation by turn, step and id.  A call's line holds its result,
    whose own message is left out.

    ``status`` is ``ok`` for plain messages and sound calls, else why a call is not
    fit for training: ``no_result``, ``circular`` or what is wrong with its
    arguments.  A result for which no call is left is ``no_call``.  All calls and results stay:
    repeats of an id are matched in their order.  NULL texts are empty and NULL turns come
    first.  Calls and results with a NULL conversation, or without an id, are never matched.
    """
    messages = messages.select(F.col("conv_id").cast("string").alias("conv_id"), "turn",
                               F.coalesce("role", F.lit("")).alias("role"),
                               F.coalesce("text", F.lit("")).alias("text"), "calls", "call_id")
    # Places in order; the turn itself goes back into the output.
    place = F.coalesce(F.col("turn").cast("long"), F.lit(FIRST)).alias("turn")
    keyed = F.col("conv_id").isNotNull() & F.col("id").isNotNull()
    calls = messages.select("conv_id", place, F.posexplode("calls").alias("pos", "x")).select(
        "conv_id", "turn", "pos", F.nullif("x.id", F.lit("")).alias("id"), "x.name", "x.arguments")
    among = W.partitionBy("conv_id", "id", "turn").orderBy("pos", "name", "arguments")
    calls = calls.filter(keyed).withColumn("nth", F.row_number().over(among)).unionByName(
        calls.filter(~keyed).withColumn("nth", F.lit(None).cast("int")))
    calls = materialize(calls.drop("pos").withColumn("call", F.monotonically_increasing_id()))
    results = messages.filter("role = 'tool'").select(
        "conv_id", F.nullif("call_id", F.lit("")).alias("id"), place, F.col("text").alias("result"))
    # Results that come before any call are the last to be matched.
    among = W.partitionBy("conv_id", "id", "asked").orderBy(F.col("turn") < F.col("asked"), "turn", "result")
    matched = _asked(results.filter(keyed), calls).withColumn("nth", F.row_number().over(among)).select(
        "conv_id", "id", F.col("asked"), "nth", F.col("turn").alias("answered"), "result")

    @F.pandas_udf("status string, line string")
    def call_line(ids: pd.Series, names: pd.Series, arguments: pd.Series, texts: pd.Series,
                  steps: pd.Series, is_call: pd.Series) -> pd.DataFrame:
        rows = []
        for id_, name, given, text, step, asks in zip(ids, names, arguments, texts, steps, is_call, strict=True):
            if not asks:
                rows.append(("no_call", canonical({"content": text, "role": "tool"})))
                continue
            wrong = problem(given, tools.get(name))
            status = wrong or ("circular" if pd.isna(step) else "no_result" if text is None else "ok")
            body = given if wrong == "not_json" else None if wrong == "unknown_tool" and not given else given
            try:
                body = json.loads(body or "null")
            except ValueError:
                pass
            rows.append((status, canonical({"arguments": body, "id": id_, "name": name, "result": text,
                                            "role": "tool_call"})))
        return pd.DataFrame(rows, columns=["status", "line"])

    @F.pandas_udf("string")
    def plain_line(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([canonical({"content": t, "role": r}) for r, t in zip(roles, texts, strict=True)], dtype=object)

    ordered = calls.join(call_order(calls), "call", "left").withColumnRenamed("turn", "asked")
    linked = (ordered.filter(keyed).join(matched, ["conv_id", "id", "asked", "nth"], "full")
              .unionByName(ordered.filter(~keyed), allowMissingColumns=True)
              .unionByName(results.filter(~keyed).withColumnRenamed("turn", "answered"), allowMissingColumns=True))
    is_call = F.col("call").isNotNull()
    lines = (linked.withColumn("id", F.coalesce("id", F.lit("")))
             .withColumn("x", call_line("id", "name", "arguments", "result", "step", is_call))
             .select("conv_id", F.nullif(F.when(is_call, F.col("asked")).otherwise(F.col("answered")), F.lit(FIRST))
                     .cast(messages.schema["turn"].dataType).alias("turn"),
                     F.when(is_call, F.coalesce("step", F.lit(-2)) + 1).otherwise(0).alias("step"),
                     "id", "x.status", "x.line"))
    plain = messages.filter("role <> 'tool'").select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit("").alias("id"), F.lit("ok").alias("status"),
        plain_line("role", "text").alias("line"))
    return plain.unionByName(lines)
