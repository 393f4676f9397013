"""Chats with tool calls as canonical JSON lines, in an order in which they can be replayed.

Calls and their results are linked by identifier with a hash join, wherever in
the chat the result arrived. A call may use the result of another one, named in
its arguments as ``{"$result": "<call id>"}``; calls are then put in
topological order. Arguments are checked against the tool's parameters. All
steps are DataFrame expressions, and no step gathers a whole chat in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.ranks import rank_within
from tidepool.operators.lookup import small_side
from tidepool.session import materialize, settle

#: Null values are written, so that they differ from missing ones.
WITH_NULLS = {"ignoreNullFields": "false"}
#: JSON types of a parameter, and how a value of this type is described.
TYPES = {
    "string": "^STRING", "integer": r"^(BIGINT|DECIMAL\(\d+,0\))", "number": "^(BIGINT|DECIMAL|DOUBLE)", "boolean": "^BOOLEAN",
    "array": "^ARRAY", "object": "^OBJECT",
}
REFERENCE = r'"\$result"\s*:\s*"([^"\\]+)"'


def list_calls(messages: DataFrame) -> DataFrame:
    """One row per tool call, with ``id`` null where it cannot link: missing, or used by an earlier call of the chat."""
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"),
    )
    firsts = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "place")).alias("first"))
    a, b = calls.alias("a"), firsts.alias("b")
    joined = a.join(b, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.call_id") == F.col("b.call_id")), "left")
    own = F.struct("a.turn", "a.place").eqNullSafe(F.col("b.first"))
    return joined.select("a.*", F.when(own, F.col("a.call_id")).alias("id"))


def order_calls(calls: DataFrame) -> DataFrame:
    """``(conv_id, id, turn_at, level, circular)`` for calls that use other calls' results: the
    turn and the level within it at which everything they use is there.

    Each round places the calls whose sources are all placed, so there are as
    many rounds as the longest chain of calls; what is never placed is circular."""
    uses = calls.where("id is not null").select(
        "conv_id", "id", "turn", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("source")
    )
    known = calls.where("id is not null").select(F.col("conv_id").alias("c"), F.col("id").alias("source"), F.col("turn").alias("source_turn"))
    edges = materialize(
        uses.join(known, uses["conv_id"].eqNullSafe(known["c"]) & (uses["source"] == known["source"])).select(
            "conv_id", "id", "turn", known["source"].alias("source"), "source_turn"
        ), "uses",
    )
    users = edges.select("conv_id", "id").distinct()
    sources = edges.alias("e").join(
        users.select(F.col("conv_id").alias("c"), F.col("id").alias("u")), F.col("e.conv_id").eqNullSafe(F.col("c")) & (F.col("source") == F.col("u")), "left"
    )
    open_edges = settle(sources.select(
        "conv_id", "id", "turn", "source", F.when(F.col("u").isNull(), F.struct(F.col("source_turn").alias("turn_at"), F.lit(0).alias("level"))).alias("at")
    ))
    placed = None
    while True:
        ready = open_edges.groupBy("conv_id", "id").agg(
            F.max("at").alias("latest"), F.min("turn").alias("turn"), F.count_if(F.col("at").isNull()).alias("waits")
        ).where("waits = 0").select(
            "conv_id", "id", F.when(F.col("turn") > F.col("latest.turn_at"), F.struct(F.col("turn").alias("turn_at"), F.lit(0).alias("level")))
            .otherwise(F.struct(F.col("latest.turn_at").alias("turn_at"), (F.col("latest.level") + 1).alias("level"))).alias("new"),
        )
        ready = settle(ready)
        if not ready.limit(1).count():
            break
        placed = ready if placed is None else placed.unionByName(ready)
        r = ready.select(F.col("conv_id").alias("c"), F.col("id").alias("r"), "new")
        left = open_edges.join(r.select("c", F.col("r").alias("done")), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("id") == F.col("done")), "left_anti")
        open_edges = settle(left.join(r, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("source") == F.col("r")), "left").select(
            "conv_id", "id", "turn", "source", F.coalesce("at", "new").alias("at")
        ))
    circular = open_edges.groupBy("conv_id", "id").agg(F.min("turn").alias("turn_at")).select(
        "conv_id", "id", "turn_at", F.lit(0).alias("level"), F.lit(True).alias("circular")
    )
    if placed is None:
        return circular
    return placed.select("conv_id", "id", "new.turn_at", "new.level", F.lit(False).alias("circular")).unionByName(circular)


def argument_problems(values: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (a map of variants, null if they are not one object):
    missing, mistyped or unknown ones. A reference to a result fits any type."""
    kind = lambda v: F.schema_of_variant(v)
    fits = F.lit(False)
    given = lambda p: F.element_at(values, p["name"])
    refers = lambda v: F.coalesce(F.to_json(v).rlike(r'^\{"\$result":"[^"]+"\}$'), F.lit(False))

    def wrong(p: Column) -> Column:
        ok = fits
        for name, pattern in TYPES.items():
            ok = ok | ((p["type"] == name) & kind(given(p)).rlike(pattern))
        absent = given(p).isNull() | (kind(given(p)) == "VOID")
        return (
            F.when(absent & p["required"], F.concat(F.lit("missing argument "), p["name"]))
            .when(~absent & ~refers(given(p)) & ~ok, F.concat(F.lit("wrong type of "), p["name"]))
        )

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(values), names), lambda n: F.concat(F.lit("unknown argument "), n))
    return F.when(values.isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(
        F.concat(F.array_compact(F.transform(parameters, wrong)), F.array_sort(unknown))
    )


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, call and result: ``conv_id``, ``position`` in its chat from 0, ``kind``,
    ``call_id``, ``problems`` and ``line``, a JSON object with sorted keys and without blanks.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``, ``name`` and
    ``arguments`` as JSON text) and ``tool_call_id`` (set on results). ``tools``: ``name`` and ``parameters``
    (an array of ``name``, ``type``, ``required``); of two tools of one name, one counts. A result stands right
    after its call; one whose call is missing keeps its turn. Nothing is dropped: calls that cannot link, are
    circular, fail their schema or have no result say so in ``problems``. Null values stand as ``null`` in the line.
    Extra columns are ignored, and no messages give no rows."""
    calls = materialize(list_calls(messages), "calls")
    places = order_calls(calls).withColumnsRenamed({"conv_id": "c", "id": "i"})
    results = messages.where("tool_call_id is not null").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
    answered = results.select(F.col("conv_id").alias("rc"), F.col("call_id").alias("ri")).distinct()
    schemas = tools.where("name is not null").groupBy("name").agg(F.first("parameters").alias("parameters")).withColumnRenamed("name", "tool")
    parsed = F.expr("try_cast(try_parse_json(arguments) as map<string, variant>)")
    checked = (
        calls.join(places, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("id") == F.col("i")), "left")
        .join(answered, F.col("conv_id").eqNullSafe(F.col("rc")) & (F.col("id") == F.col("ri")), "left")
        .join(small_side(schemas), F.col("name") == F.col("tool"), "left")
        .withColumn("given", parsed)
    )
    note = lambda when, text: F.array_compact(F.array(F.when(when, F.lit(text))))
    problems = F.concat(
        note(F.col("id").isNull(), "no identifier of its own"),
        F.when(F.col("tool").isNull(), F.array(F.lit("unknown tool"))).otherwise(argument_problems(F.col("given"), F.col("parameters"))),
        note(F.coalesce("circular", F.lit(False)), "circular use of results"),
        note(F.col("ri").isNull(), "no result"),
    )
    placed = materialize(checked.select(
        "conv_id", F.coalesce("turn_at", "turn").alias("at"), F.coalesce("level", F.lit(0)).alias("level"), "turn", "place", "id", "call_id",
        problems.alias("problems"),
        F.to_json(F.struct(F.expr("coalesce(try_parse_json(arguments), to_variant_object(array(arguments)))").alias("arguments"), F.col("call_id").alias("id"), F.lit("call").alias("kind"), "name"), WITH_NULLS).alias("line"),
    ), "placed-calls")
    own = placed.where("id is not null").select(
        F.col("conv_id").alias("c"), F.col("id").alias("i"), F.struct("at", "level", F.col("turn").alias("asked"), "place").alias("slot")
    )
    linked = results.join(own, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("call_id") == F.col("i")), "left")
    slot = lambda at, level, asked, place, kind: F.struct(
        at.alias("at"), level.alias("level"), asked.alias("asked"), place.alias("place"), F.lit(kind).alias("kind")
    )
    lines = (
        messages.where("tool_call_id is null").select(
            "conv_id", F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.array().cast("array<string>").alias("problems"),
            F.to_json(F.struct(F.col("text").alias("content"), F.lit("message").alias("kind"), "role"), WITH_NULLS).alias("line"),
            slot(F.col("turn"), F.lit(-1), F.col("turn"), F.lit(-1), 0).alias("slot"), "turn",
        )
        .unionByName(placed.select(
            "conv_id", F.lit("call").alias("kind"), "call_id", "problems", "line", slot(F.col("at"), F.col("level"), F.col("turn"), F.col("place"), 1).alias("slot"), "turn",
        ))
        .unionByName(linked.select(
            "conv_id", F.lit("result").alias("kind"), "call_id", note(F.col("i").isNull(), "no call").alias("problems"),
            F.to_json(F.struct(F.col("text").alias("content"), F.col("call_id").alias("id"), F.lit("result").alias("kind")), WITH_NULLS).alias("line"),
            slot(F.coalesce("slot.at", "turn"), F.coalesce("slot.level", F.lit(0)), F.coalesce("slot.asked", "turn"), F.coalesce("slot.place", F.lit(0)), 2).alias("slot"), "turn",
        ))
    )
    ranked = rank_within(lines, "conv_id", [F.col("slot"), F.col("turn"), F.col("line")], "position", "chat_rows")
    return ranked.select("conv_id", "position", "kind", "call_id", "problems", "line")
