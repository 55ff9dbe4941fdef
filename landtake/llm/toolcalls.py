"""Links tool calls of conversations to their results and writes both as canonical JSON.

Calls and results meet by identifier. Calls whose arguments refer to other calls' results come after
those: their levels are found over all conversations at once, in rounds that double the length of the
chains they see. Arguments are checked against the tool's schema, and every call becomes one JSON
object with sorted keys. No call or result is lost, whatever its identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landtake.session import save_work

KEY = ["conv_id", "call_id"]
CALL = [*KEY, "nth"]
#: Turns that are numbered together, as a power of two.
TURN_BITS = 10
#: More steps than any chain has; only circular ones get there.
ENDLESS = 2**60

#: How a value of each schema type looks as text in a JSON document.
LOOKS = {
    "integer": r"^-?(0|[1-9][0-9]*)$",
    "number": r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$",
    "boolean": r"^(true|false)$",
    "string": r'^".*"$',
    "object": r"^\{.*\}$",
    "array": r"^\[.*\]$",
}


def _text(value: Column) -> Column:
    """A string as JSON."""
    return F.regexp_replace(F.to_json(F.struct(value.alias("v"))), r'(?s)^\{"v":(.*)\}$', "$1")


def _arguments() -> Column:
    """The arguments object as a map from name to the value's JSON text; null if it isn't an object."""
    values = F.from_json("arguments", "map<string,variant>")
    return F.when(F.trim("arguments").startswith("{"), F.transform_values(values, lambda _, v: F.to_json(v)))


def _faults(given: Column, schema: Column) -> Column:
    """Names of arguments that are missing, unknown, repeated or of another type, each with what is wrong."""
    names = F.map_keys(given)
    repeated = F.transform(
        F.filter(F.array_distinct(names), lambda k: F.size(F.filter(names, lambda n: n == k)) > 1), lambda k: F.concat(F.lit("repeated "), k))
    missing = F.transform(
        F.filter(schema, lambda p: p["required"] & ~F.array_contains(names, p["name"])),
        lambda p: F.concat(F.lit("missing "), p["name"]))
    unknown = F.transform(
        F.filter(F.array_distinct(names), lambda k: ~F.exists(schema, lambda p: p["name"] == k)), lambda k: F.concat(F.lit("unknown "), k))
    wrong = F.transform(
        F.filter(schema, lambda p: F.exists(F.map_entries(given), lambda e: (e["key"] == p["name"]) & ~_is(e["value"], p["type"]))),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(" "), p["name"]))
    return F.array_sort(F.concat(missing, unknown, repeated, wrong))


def _is(value: Column, kind: Column) -> Column:
    fits = F.lit(False)
    for name, pattern in LOOKS.items():
        fits = F.when(kind == name, value.rlike("(?s)" + pattern)).otherwise(fits)
    return fits


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``nth``, from 1: the place of each row among those of its identifier, by turn and then by its other columns.

    Rows are numbered in blocks of turns, so that an identifier used all through a long conversation isn't sorted
    in one task.
    """
    block = [*KEY, "block"]
    rows = rows.withColumn("block", F.coalesce(F.shiftright(F.col("turn").cast("long"), TURN_BITS), F.lit(-(2**60))))
    others = [c for c in rows.columns if c not in (*block, "turn")]
    sizes = rows.groupBy(*block).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(*KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.sum("size").over(earlier)).filter("before is not null").drop("size")
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("turn", *others))
    return rows.withColumn("inside", inside).join(before, block, "left").withColumn(
        "nth", F.col("inside") + F.coalesce("before", F.lit(0))).drop("block", "inside", "before")


def call_levels(calls: DataFrame) -> DataFrame:
    """The level of every call: 0 if it needs no other, else one more than the highest that it needs.

    calls: conv_id, call_id, nth, needs. Returns conv_id, call_id, nth and level, without calls that can't be
    ordered. An identifier in ``needs`` means its first call; nulls there count for nothing.

    Every row says that a call comes at least ``steps`` after ``needed``, or after the start where that is null.
    In each round a need is replaced by what the needed call itself is known to need, if that is one call at most.
    Chains thus halve in every round, and there are never more rows than needs and calls. Calls that need several
    others wait for all but one of them. A round that settles no further call leaves only circles and missing calls.
    """
    start = calls.select(*CALL, F.lit(None).alias("needed"), F.lit(0).cast("long").alias("steps"))
    needs = calls.select(*CALL, F.explode(F.array_distinct("needs")).alias("needed"), F.lit(1).cast("long").alias("steps"))
    known = save_work(start.unionByName(needs.filter("needed is not null")))

    def open_calls():
        return known.filter("needed is not null").select(*CALL).distinct().count()

    waiting = open_calls()
    while waiting:
        begins = F.col("needed").isNull()
        targets = known.filter("nth = 1").groupBy("conv_id", F.col("call_id").cast("string").alias("id")).agg(
            F.max(F.when(begins, F.col("steps"))).alias("least"), F.count("needed").alias("open"),
            F.min("needed").alias("further"), F.max(F.when(~begins, F.col("steps"))).alias("more"))
        targets = targets.filter("open <= 1").withColumnRenamed("id", "needed")

        def add(name):
            return F.least(F.col("steps") + F.col(name), F.lit(ENDLESS))

        def link(to, steps):
            return F.struct(to.alias("needed"), steps.alias("steps"))

        nothing = F.lit(None).cast("string")
        replaced = (
            F.when(F.col("open").isNull(), F.array(link(F.col("needed"), F.col("steps"))))
            .when(F.col("open") == 0, F.array(link(nothing, add("least"))))
            .otherwise(F.array(link(nothing, add("least")), link(F.col("further"), add("more"))))
        )
        moved = known.filter(~begins).join(targets, ["conv_id", "needed"], "left").select(*CALL, F.explode(replaced).alias("r")).select(*CALL, "r.*")
        known = save_work(known.filter(begins).unionByName(moved).groupBy(*CALL, "needed").agg(F.max("steps").alias("steps")))
        before, waiting = waiting, open_calls()
        if waiting == before:
            break
    settled = known.groupBy(*CALL).agg(F.max("steps").alias("steps"), F.count("needed").alias("open")).filter("open = 0")
    return settled.select(*CALL, F.col("steps").cast("int").alias("level"))


def link_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each call and for each result without one: its place, its faults and its canonical JSON.

    calls: conv_id, turn, call_id, tool, arguments (a JSON object as text), needs (array of call_ids
    of the same conversation whose results it uses, or null). results: conv_id, call_id, turn, content.
    parameters: tool, name, type, required; a short table that describes the tools. Other columns are ignored.

    Returns conv_id, call_id, nth, turn, level, status, faults and json. Calls of level 0 need no other,
    calls of level n need one of level n - 1: ordered by level, turn, call_id and nth, every call comes
    after those it needs. status is ``ok``, ``invalid`` (see faults), ``unanswered`` (no result),
    ``early`` (the result comes before the call), ``uncalled`` (a result without a call, with the result's turn),
    ``unlinked`` (a call without an identifier or conversation) or ``circular`` (level is null; the call needs
    itself, a missing call, or one that is circular). json holds arguments, id, result and tool, keys sorted,
    without blanks; arguments given twice stand there twice, and are a fault.

    Where an identifier is used again in its conversation, its n-th call belongs to its n-th result, by turn; nth
    is that n. Rows that repeat exactly are one call or result. An empty table gives no rows of its own.
    """
    calls = calls.select(*KEY, "turn", "tool", "arguments", "needs").distinct()
    results = results.select(*KEY, "turn", "content").distinct()
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    asked = save_work(_numbered(calls.filter(named)))
    answers = _numbered(results.filter(named)).withColumnRenamed("turn", "answered").withColumn("has_result", F.lit(True))
    linked = asked.withColumn("has_call", F.lit(True)).join(answers, CALL, "full").join(call_levels(asked), CALL, "left")
    # Rows without an identifier stay out of the joins, where they would all meet in one task.
    linked = linked.unionByName(calls.filter(~named).withColumn("has_call", F.lit(True)), allowMissingColumns=True).unionByName(
        results.filter(~named).withColumnRenamed("turn", "answered").withColumn("has_result", F.lit(True)), allowMissingColumns=True)

    tools = parameters.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct("name", "type", "required"))).alias("schema"))
    given, called = F.col("given"), F.col("has_call").isNotNull()
    body = F.array_join(F.transform(F.array_sort(F.map_entries(given)), lambda e: F.concat(_text(e["key"]), F.lit(":"), e["value"])), ",")
    faults = (
        F.when(~called, F.array().cast("array<string>"))
        .when(F.col("schema").isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no object"))).otherwise(_faults(given, F.col("schema")))
    )
    status = (
        F.when(~called, "uncalled").when(~named, "unlinked")
        .when(F.col("level").isNull(), "circular").when(F.col("has_result").isNull(), "unanswered")
        .when(F.col("answered") <= F.col("turn"), "early").when(F.size("faults") > 0, "invalid").otherwise("ok")
    )
    null = F.lit("null")

    def text(name):
        return F.when(F.col(name).isNull(), null).otherwise(_text(F.col(name).cast("string")))

    json = F.concat(
        F.lit('{"arguments":'), F.coalesce(F.concat(F.lit("{"), body, F.lit("}")), null), F.lit(',"id":'), text("call_id"),
        F.lit(',"result":'), text("content"), F.lit(',"tool":'), text("tool"), F.lit("}"))
    return (
        linked.join(tools, "tool", "left").withColumn("given", _arguments()).withColumn("faults", faults)
        .select(*CALL, F.coalesce("turn", "answered").alias("turn"), "level", status.alias("status"), "faults", json.alias("json"))
    )
