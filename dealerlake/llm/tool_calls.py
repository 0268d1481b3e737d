"""Links tool calls in chats to their results and writes them as canonical JSON.

Calls and results meet by conversation and call id. A call may use results of other calls of its
conversation: an argument ``{"$result": "<call id>"}`` names one. ``step`` is 1 for a call that
uses none, and one more than the latest that it uses otherwise, so steps give a valid order.
Arguments are checked against the tool's schema (``required`` names and ``properties`` with
``type`` and ``enum``).

One row per distinct call. ``problem`` is null for a sound call, or else the first that holds of:
not a JSON object, unknown tool, missing argument, unknown argument, wrong type, not allowed,
repeated id, no result, unknown call used, circular use. Calls without a sound order have a null
``step``. Rows without a conversation or call id are left out, since nothing can refer to them; of
several results for a call the first in text order counts.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _used(value: object) -> list[str]:
    """Ids of the calls whose results a JSON value uses."""
    if isinstance(value, dict):
        if value.keys() == {"$result"}:
            return [str(value["$result"])]
        value = [*value.values()]
    return [i for v in value for i in _used(v)] if isinstance(value, list) else []


def _problem(arguments: object, schema: dict | None) -> str | None:
    if not isinstance(arguments, dict):
        return "not a JSON object"
    if schema is None:
        return "unknown tool"
    known = schema.get("properties", {})
    if any(name not in arguments for name in schema.get("required", [])):
        return "missing argument"
    for name, value in sorted(arguments.items()):
        if name not in known:
            return "unknown argument"
        if _used([value]):
            continue  # its type is known when the call runs
        kind = known[name].get("type")
        if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) != (kind == "boolean")):
            return "wrong type"
        if value not in known[name].get("enum", [value]):
            return "not allowed"
    return None


def _checked(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    @F.arrow_udf("struct<arguments:string, uses:array<string>, problem:string>")
    def of(names: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for tool, text in zip(names.to_pylist(), texts.to_pylist()):
            try:
                value = json.loads(text or "")
            except (ValueError, RecursionError):
                value = None
            out.append({"arguments": canonical(value), "uses": sorted({*_used(value)}), "problem": _problem(value, schemas.get(tool))})
        return pa.array(out, pa.struct([("arguments", pa.string()), ("uses", pa.list_(pa.string())), ("problem", pa.string())]))

    return of(name, arguments)


def _steps(calls: DataFrame) -> DataFrame:
    """``step`` of every call (conv_id, call_id, uses) that can be ordered, found step by step."""
    uses = calls.select("conv_id", "call_id", F.explode("uses").alias("used")).checkpoint()
    done = calls.where(F.size("uses") == 0).select("conv_id", "call_id", F.lit(1).alias("step")).checkpoint()
    step, found = 1, done
    while not found.isEmpty():
        step += 1
        ready = uses.join(done.select("conv_id", F.col("call_id").alias("used"), "step"), ["conv_id", "used"], "left")
        ready = ready.groupBy("conv_id", "call_id").agg(F.max("step").alias("last"), F.max(F.col("step").isNull()).alias("open"))
        found = ready.where((F.col("last") == step - 1) & ~F.col("open")).select("conv_id", "call_id", F.lit(step).alias("step")).checkpoint()
        done = done.unionByName(found)
    return done


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``conv_id``, ``call_id``, ``step``, ``problem`` and ``message`` (canonical JSON) of every distinct call.

    ``calls`` has conv_id, call_id, name and arguments (JSON text); ``results`` has conv_id, call_id and content.
    """
    calls = calls.select("conv_id", "call_id", "name", "arguments").where("conv_id is not null and call_id is not null").distinct()
    calls = calls.withColumn("c", _checked(F.col("name"), F.col("arguments"), schemas)).select("conv_id", "call_id", "name", "c.*").checkpoint()
    by_id = calls.groupBy("conv_id", "call_id").agg(F.count("*").alias("same"), F.array_distinct(F.flatten(F.collect_list("uses"))).alias("uses"))
    steps = _steps(by_id)
    unknown = by_id.select("conv_id", F.col("call_id"), F.explode("uses").alias("used")).join(
        by_id.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti").select("conv_id", "call_id", F.lit(True).alias("lost")).distinct()
    content = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("result"), F.lit(True).alias("answered"))
    keys = ["conv_id", "call_id"]
    rows = calls.drop("uses").join(by_id.drop("uses"), keys).join(steps, keys, "left").join(unknown, keys, "left").join(content, keys, "left")
    problem = F.coalesce(
        "problem", F.when(F.col("same") > 1, "repeated id"), F.when(F.col("answered").isNull(), "no result"),
        F.when(F.col("lost"), "unknown call used"), F.when(F.col("step").isNull(), "circular use"))
    text = lambda c: F.coalesce(F.expr(f"substring(to_json(array({c})), 2, length(to_json(array({c}))) - 2)"), F.lit("null"))
    message = F.concat(
        F.lit('{"arguments":'), F.col("arguments"), F.lit(',"id":'), text("cast(call_id as string)"), F.lit(',"name":'), text("name"),
        F.lit(',"result":'), text("result"), F.lit("}"))
    return rows.select(*keys, "step", problem.alias("problem"), message.alias("message"))
