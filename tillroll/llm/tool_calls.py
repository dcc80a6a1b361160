"""Formatting chats with tool calls for training.

Calls and results are joined by conversation and identifier, calls of one turn
are put in topological order of what they need from each other, arguments are
checked against the tool's schema, and every message becomes one line of
canonical JSON (sorted keys, no blanks).  A conversation is its lines in the
order of ``position``; no conversation is ever gathered into one row, however
many turns it has.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import saved

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
          "null": type(None)}
_CHECKED = {"type", "enum", "required", "properties", "additionalProperties", "items"}
_SHAPES = {"type": (str, list), "enum": list, "required": list, "properties": dict, "additionalProperties": bool}
# These describe a value and do not restrict it.
_NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format"}


def canonical(value: object) -> str:
    """JSON with sorted keys and without blanks; refuses values that JSON lacks."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def unsupported(schema: object, path: str = "$") -> str | None:
    """The first part of a schema that :func:`violation` cannot check, or None."""
    if not isinstance(schema, dict):
        return f"schema of {path} is not supported"
    kinds = schema.get("type", [])
    if unknown := sorted(schema.keys() - _CHECKED - _NOTES):
        return f"schema keyword {unknown[0]} of {path} is not supported"
    if wrong := [name for name, shape in _SHAPES.items() if name in schema and not isinstance(schema[name], shape)]:
        return f"schema keyword {wrong[0]} of {path} is not supported"
    if not all(isinstance(kind, str) and kind in _TYPES for kind in ([kinds] if isinstance(kinds, str) else kinds)):
        return f"schema type of {path} is not supported"
    inner = [(own, f"{path}.{name}") for name, own in schema.get("properties", {}).items()]
    inner += [(schema["items"], f"{path}[]")] if "items" in schema else []
    return next((found for own, place in inner if (found := unsupported(own, place))), None)


def violation(value: object, schema: dict, path: str = "$") -> str | None:
    """The first way in which ``value`` breaks ``schema``, or None.

    Understands ``type``, ``enum``, ``required``, ``properties``,
    ``additionalProperties: false`` and ``items``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = [kind for kind in kinds if isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))]
    if kinds and not fits:
        return f"{path} is not {' or '.join(kinds)}"
    if "enum" in schema and not any(value == own and isinstance(value, bool) == isinstance(own, bool) for own in schema["enum"]):
        return f"{path} is not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name} is not known"
            if name in known and (found := violation(value[name], known[name], f"{path}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for k, item in enumerate(value) if (found := violation(item, schema["items"], f"{path}[{k}]"))), None)
    return None


@lru_cache(maxsize=1000)
def read_schema(text: str | None) -> tuple[object, str | None]:
    """A schema and what keeps it from being checked; a text that is not JSON, or nested too deeply, is no schema."""
    try:
        schema = json.loads(text or "")
        return schema, unsupported(schema)
    except (ValueError, RecursionError):
        return None, "schema is not JSON"


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, turn, call_id, level`` for calls with a column ``needs`` (identifiers of calls whose results they use).

    Calls that need nothing open have level 0, those that need only them level
    1, and so on.  Needs are open within the own turn and met by earlier turns.
    A call that needs a later, unknown or circular result has level null.
    """
    key = ["conv_id", "call_id"]
    nodes = calls.select("conv_id", "call_id", "turn")
    wanted = calls.select("conv_id", "call_id", "turn", F.explode("needs").alias("need"))
    given = nodes.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("need"), F.col("turn").alias("_turn"))
    # Only a call of the same turn can come first; any other need becomes null, which nothing meets.
    need = F.when(F.col("_turn").eqNullSafe(F.col("turn")), wanted["need"])
    edges = (wanted.join(given, (F.col("conv_id") == F.col("_conv")) & (wanted["need"] == given["need"]), "left")
             .where("_turn IS NULL OR _turn >= turn")
             .select("conv_id", "call_id", need.alias("need")).distinct())
    edges = saved(edges, "call-edges")
    waiting = edges.select(*key).distinct()
    levels = saved(nodes.join(waiting, key, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    done, level = levels, 0
    while not edges.isEmpty():
        level += 1
        met = done.select("conv_id", F.col("call_id").alias("need"))
        left = saved(edges.join(met, ["conv_id", "need"], "left_anti").select(*edges.columns), "call-edges")
        free = edges.select(*key).distinct().join(left.select(*key).distinct(), key, "left_anti")
        done = saved(nodes.join(free, key).select(*nodes.columns).withColumn("level", F.lit(level)), "call-levels")
        if done.isEmpty():
            break
        levels, edges = levels.unionByName(done), left
    return nodes.join(levels.select(*key, "level"), key, "left")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per message: ``conv_id, position, kind, call_id, problem, json``.

    ``messages`` has ``conv_id, turn, role, text``; ``calls`` has ``conv_id,
    turn, call_id, tool, arguments`` (JSON) and ``needs``; ``results`` has
    ``conv_id, call_id, content``; ``schemas`` has ``tool, schema`` (JSON).
    A message comes before the calls of its turn, each call before its result.

    Of calls that share an identifier the first is linked with the result that
    sorts first; further ones are rows of their own.  ``problem`` names what is
    wrong with a call or result: arguments that are not JSON (or hold half a
    surrogate pair, or are nested too deeply), a broken schema, a schema with
    keywords that are not supported, an unknown tool, needs that cannot be met,
    no result, no call, or a repeated identifier; such rows are returned, at the
    end of their turn or conversation, so that the reader decides.  Rows without a conversation or
    call identifier cannot be linked and get a problem too.
    """
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # Saved with their numbers, so that rows which repeat in full are still told apart.
    calls = saved(calls.select("conv_id", "turn", "call_id", "tool", "arguments",
                               F.coalesce("needs", F.array().cast("array<string>")).alias("needs"),
                               F.monotonically_increasing_id().alias("row_id")), "calls")
    results = saved(results.select("conv_id", "call_id", "content", F.monotonically_increasing_id().alias("row_id")), "results")
    first = saved(calls.where(linkable).groupBy("conv_id", "call_id")
                  .agg(F.min(F.struct("turn", "tool", "arguments", "needs", "row_id")).alias("call"))
                  .select("conv_id", "call_id", "call.*"), "first-calls")
    answers = (results.where(linkable).groupBy("conv_id", "call_id").agg(F.min(F.struct("content", "row_id")).alias("result"))
               .select("conv_id", "call_id", "result.*", F.lit(True).alias("answered")))
    linked = (first.drop("row_id").withColumn("called", F.lit(True)).join(answers.drop("row_id"), ["conv_id", "call_id"], "full")
              .join(call_levels(first).drop("turn"), ["conv_id", "call_id"], "left"))
    # Without an identifier, or with one that the first call or result has taken.
    lost = (calls.join(first.select("row_id"), "row_id", "left_anti")
            .select("conv_id", "call_id", "turn", "tool", "arguments", F.lit(True).alias("called"))
            .unionByName(results.join(answers.select("row_id"), "row_id", "left_anti")
                         .select("conv_id", "call_id", "content", F.lit(True).alias("answered")), allowMissingColumns=True)
            .withColumn("repeated", linkable))
    rows = messages.select("conv_id", "turn", "role", "text").unionByName(
        linked.drop("needs").unionByName(lost, allowMissingColumns=True), allowMissingColumns=True)
    # Of schemas that repeat a tool, the one that sorts first counts.
    tools = schemas.where("tool IS NOT NULL").groupBy("tool").agg(F.min("schema").alias("schema"), F.lit(True).alias("known"))
    rows = rows.join(tools, "tool", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, lines, kinds = [], [], []
            for row in batch.to_pylist():
                problem, parts = None, []
                if row["called"]:
                    arguments = row["arguments"]
                    try:
                        arguments = json.loads(arguments or "")
                        canonical(arguments).encode()
                        schema, unchecked = read_schema(row["schema"])
                        problem = "unknown tool" if not row["known"] else unchecked or violation(arguments, schema)
                    except (ValueError, RecursionError):
                        arguments, problem = row["arguments"], "arguments are not JSON"
                    if row["conv_id"] is None or row["call_id"] is None:
                        problem = "no identifier"
                    elif row["repeated"]:
                        problem = "repeated identifier"
                    elif row["level"] is None:
                        problem = problem or "needs cannot be met"
                    elif not row["answered"]:
                        problem = problem or "no result"
                    parts.append(("call", {"role": "assistant", "tool_call": {
                        "id": row["call_id"], "name": row["tool"], "arguments": arguments}}))
                if row["answered"]:
                    problem = problem or (None if row["called"] else "repeated identifier" if row["repeated"] else "no call")
                    parts.append(("result", {"role": "tool", "tool_call_id": row["call_id"], "content": row["content"]}))
                parts = parts or [("message", {"role": row["role"], "content": row["text"]})]
                problems.append(problem)
                kinds.append([kind for kind, _ in parts])
                lines.append([canonical(value) for _, value in parts])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("conv_id", "turn", "call_id", "level")), pa.array(problems, pa.string()),
                 pa.array(kinds, pa.list_(pa.string())), pa.array(lines, pa.list_(pa.string()))],
                names=["conv_id", "turn", "call_id", "level", "problem", "kinds", "lines"])

    kind = rows.schema
    written = rows.mapInArrow(write, f"conv_id {kind['conv_id'].dataType.simpleString()}, turn {kind['turn'].dataType.simpleString()}, "
                              "call_id string, level int, problem string, kinds array<string>, lines array<string>")
    # Saved, since dealing rows out by range reads them twice.
    each = saved(written, "chat-rows").select("*", F.posexplode(F.arrays_zip("kinds", "lines")).alias("part", "line"))
    order = [F.col("turn").asc_nulls_last(), (F.col("line.kinds") != "message").asc(), F.col("level").asc_nulls_last(),
             F.col("call_id").asc(), F.col("part").asc(), F.col("line.lines").asc()]
    # A long conversation spans several ranges; its lines are numbered in each, from where the range before ended.
    ranges = saved(each.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()), "lines")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("conv_id", "range").count()
              .select(F.col("conv_id").alias("_conv"), F.col("range").alias("_range"), F.sum("count").over(earlier).alias("before"))
              .where("before > 0"))  # at most one row for each range
    within = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    numbered = ranges.withColumn("within", within).join(
        F.broadcast(starts), F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("range") == F.col("_range")), "left")
    return numbered.select("conv_id", (F.col("within") + F.coalesce("before", F.lit(0))).alias("position"),
                           F.col("line.kinds").alias("kind"), "call_id", "problem", F.col("line.lines").alias("json"))
