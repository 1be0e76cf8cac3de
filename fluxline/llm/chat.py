"""Chat formatting with tool calls linked to their results.

Calls and results meet in a hash join on conversation and call id.  Messages
are then put in topological order: a result without calls of its own stands right
behind its call, and one that makes calls again never before its call, however long
the chain of calls that led to it.  Arguments are checked against the
tools' schemas, and each message becomes one canonical JSON object: sorted keys,
no spaces.  Everything runs as DataFrame functions, and a conversation is never
gathered in one place: its order is a sort key of each message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxline.session import checkpoint_root

# Tool name -> argument -> (JSON type, whether it is required).
Schemas = Mapping[str, Mapping[str, tuple[str, bool]]]
TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "array": "ARRAY.*", "object": "OBJECT.*"}


def argument_errors(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (a variant), as an array of texts."""
    kind = F.schema_of_variant(arguments)
    errors = F.when(arguments.isNull() | ~kind.startswith("OBJECT"), F.array(F.lit("arguments are not an object")))
    for tool, parameters in schemas.items():
        found = []
        for parameter, (wanted, required) in sorted(parameters.items()):
            value = F.try_variant_get(arguments, f"$.{parameter}", "variant")
            right = F.schema_of_variant(value).rlike(f"^({TYPES[wanted]})$")
            found.append(F.when(value.isNull(), F.lit(f"{parameter} is missing") if required else None).when(~right, F.lit(f"{parameter} is not of type {wanted}")))
        errors = errors.when(name == tool, F.array_compact(F.array(*found)) if found else F.array().cast("array<string>"))
    return errors.otherwise(F.array(F.lit("unknown tool")))


def ordered_answers(answers: DataFrame) -> DataFrame:
    """Where messages that answer a call and make calls themselves stand.

    Input: ``conv_id``, ``turn``, ``call_id`` (the call answered) and ``asked``,
    the ``turn`` and ``result_of`` of the message that made this call (null:
    none did).  Adds ``at_turn``, the latest turn on the chain of calls that led
    to the message; ``depth``, its distance on the chain from the first message
    of the chain there; and ``circular``, if the chain runs in a circle.

    Every round joins a stretch of each chain to the next one and so doubles
    its length: a chain of n messages takes about log2(n) rounds.
    """
    checkpoint_root(answers.sparkSession)
    known, spoken = F.col("asked").isNotNull(), F.col("asked.result_of").isNull()
    after = known & spoken & (F.col("turn").isNull() | (F.col("asked.turn") >= F.col("turn")))
    chains = answers.distinct().select(
        "conv_id", "turn", "call_id", F.lit(1).cast("long").alias("length"),
        F.when(after, F.col("asked.turn")).otherwise(F.col("turn")).alias("at_turn"),
        F.when(after, 1).otherwise(0).cast("long").alias("depth"), F.when(known & ~spoken, F.col("asked")).alias("next"),
    ).checkpoint()
    rounds = chains.count().bit_length() + 1
    while rounds and chains.where("next is not null").limit(1).count():
        a, b = chains.alias("a"), chains.alias("b")
        same = (F.col("a.conv_id") == F.col("b.conv_id")) & F.col("a.next.turn").eqNullSafe(F.col("b.turn")) & (F.col("a.next.result_of") == F.col("b.call_id"))
        further = F.col("b.conv_id").isNotNull() & (F.col("a.at_turn").isNull() | (F.col("b.at_turn") >= F.col("a.at_turn")))
        chains = a.join(b, same, "left").select(
            "a.conv_id", "a.turn", "a.call_id", (F.col("a.length") + F.coalesce("b.length", F.lit(0))).alias("length"),
            F.when(further, F.col("b.at_turn")).otherwise(F.col("a.at_turn")).alias("at_turn"),
            F.when(further, F.col("a.length") + F.col("b.depth")).otherwise(F.col("a.depth")).alias("depth"), F.col("b.next").alias("next"),
        ).checkpoint()
        rounds -= 1
    circular = F.col("next").isNotNull()
    return chains.select(
        "conv_id", "turn", "call_id", F.when(circular, F.col("turn")).otherwise(F.col("at_turn")).alias("at_turn"),
        F.when(circular, 0).otherwise(F.col("depth")).alias("depth"), circular.alias("circular"),
    )


def format_chats(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per message and call result, in an order that respects every call.

    Input: ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (array of
    ``call_id``, ``name`` and ``arguments`` as JSON text) and ``result_of`` (the
    call that a message answers, or null).  Output: ``conv_id``, ``turn``,
    ``position`` (an array; a conversation's order is that of ``turn``, then
    ``position``), ``place`` (which call of its message a moved result answers,
    else 0), ``role``, ``call_id``, ``status`` and ``message``.

    ``status`` is ``ok``; ``invalid call`` if any call of the message has wrong
    arguments; ``unanswered`` if one has no result; for results ``unlinked`` if
    the conversation has no such call, and ``circular`` if a message answers,
    directly or through others, a call of its own.  Unlinked and circular
    results keep their own turn.  When a conversation uses a call id twice,
    results go to the first call.  A linked result that makes calls of its own
    keeps its turn, or moves behind its call if that comes later; its calls'
    results follow it, and its ``status`` is that of its own calls.

    Repeated rows stay, and nulls become JSON nulls.  Without a ``conv_id``,
    calls and results aren't linked.  Texts of any length pass whole, and
    columns other than those above are ignored.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "calls", "result_of")
    calls = messages.select("conv_id", "turn", "result_of", F.posexplode("calls").alias("at", "call")).select("conv_id", "turn", "result_of", "at", "call.call_id")
    first_calls = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "at", "result_of")).alias("asked"))

    checked = F.transform(
        F.coalesce("calls", F.array().cast(messages.schema["calls"].dataType)),
        lambda c: F.struct(F.try_parse_json(c["arguments"]).alias("arguments"), c["call_id"].alias("id"), c["name"].alias("name")),
    )
    wrong = F.exists("checked", lambda c: F.size(argument_errors(c["name"], c["arguments"], schemas)) > 0)
    calling = F.size("checked") > 0
    status = F.when(~calling, "ok").when(wrong, "invalid call").when(F.col("open"), "unanswered").otherwise("ok")

    def body(*more: Column) -> Column:
        parts = [F.col("text").alias("content"), F.col("role"), *more]
        plain, with_calls = (F.to_json(F.struct(*x), {"ignoreNullFields": "false"}) for x in (parts, [*parts, F.col("checked").alias("tool_calls")]))
        return F.when(calling, with_calls).otherwise(plain).alias("message")

    results = messages.where("result_of is not null").withColumnRenamed("result_of", "call_id").join(first_calls, ["conv_id", "call_id"], "left")
    linked, makes_calls = F.col("asked").isNotNull(), F.size(F.coalesce("calls", F.array())) > 0
    answered = results.where(linked).select("conv_id", "call_id").distinct()
    open_turns = calls.join(answered, ["conv_id", "call_id"], "left_anti").select("conv_id", "turn", F.lit(True).alias("open")).distinct()

    asked = F.when(linked, F.struct("asked.turn", "asked.result_of")).alias("asked")
    chained = ordered_answers(results.where(makes_calls).select("conv_id", "turn", "call_id", asked))
    # A result with calls stands at its own place on the chain, any other at that of the message it answers.
    moved = linked & ~makes_calls
    results = results.withColumn(
        "key", F.when(moved, F.struct("asked.turn", F.col("asked.result_of").alias("call_id"))).when(makes_calls, F.struct("turn", "call_id"))
    )
    found = chained.select("conv_id", F.struct("turn", "call_id").alias("key"), "at_turn", "depth", "circular")
    results = results.join(found, ["conv_id", "key"], "left")

    place = F.when(moved, F.col("asked.at") + 1).otherwise(0)
    stands = F.when(moved, F.col("asked.turn")).otherwise(F.col("turn"))
    position = lambda *keys: F.array(*(k.cast("long") for k in keys)).alias("position")
    results = results.withColumn("checked", checked).join(open_turns, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("at_turn", stands).alias("turn"),
        position(F.coalesce("depth", F.lit(0)), stands, place, F.col("turn")), place.alias("place"), "role", "call_id",
        F.when(~linked, "unlinked").when(makes_calls & F.col("circular"), "circular").otherwise(status).alias("status"),
        body(F.col("call_id").alias("tool_call_id")),
    )
    spoken = messages.where("result_of is null").withColumn("checked", checked).join(open_turns, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", position(F.lit(0), F.col("turn"), F.lit(0), F.col("turn")), F.lit(0).alias("place"), "role",
        F.lit(None).cast("string").alias("call_id"), status.alias("status"), body(),
    )
    return spoken.unionByName(results)
