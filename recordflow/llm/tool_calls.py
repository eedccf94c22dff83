"""Linking tool calls to their results for chat training data.

Calls and results meet by conversation and identifier, and by their turns where an
identifier comes several times.  A call may need the results of
others; every call gets a step that is higher than those of the calls it needs, so
that sorting by step puts each conversation in a possible order.  Arguments are checked
against the tool's schema, and every linked call is written as canonical JSON: no white
space, keys in order at every level, and one form for each number.  All work is in
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from recordflow.llm.common import checkpointed

# JSON schema types by the types that Spark reports for parsed values.
TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DOUBLE", "DECIMAL"),
    "boolean": ("BOOLEAN",),
    "object": ("OBJECT",),
    "array": ("ARRAY",),
    "null": ("VOID",),
}


# The parts of a JSON text: strings, other values, and what stands between them.
JSON_PARTS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^",:\[\]{}]++|[,:\[\]{}])'


def plain_numbers(json: F.Column) -> F.Column:
    """JSON without white space whose numbers have no exponent and no zeros after their last decimal.

    Numbers too large or too small to be written so keep their exponent.
    """

    def plain(part: F.Column) -> F.Column:
        value = part.try_cast("double")
        digits = F.when(F.abs(value) < 1, part.try_cast("decimal(38,37)").cast("string")).otherwise(part.try_cast("decimal(38,10)").cast("string"))
        digits = F.regexp_replace(F.regexp_replace(digits, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        return F.when(part.rlike(r"^-?[0-9]+(\.0|\.[0-9]+E-?[0-9]+)$") & (digits.try_cast("double") == value), digits).otherwise(part)

    parts = F.regexp_extract_all(json, F.lit(JSON_PARTS), F.lit(1))
    return F.when(json.rlike(r"[0-9]\.0[,}\]]|[0-9]\.0$|[0-9]E-?[0-9]"), F.array_join(F.transform(parts, plain), "")).otherwise(json)


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step`` for ``conv_id, call_id, needs`` (array of call ids): the longest way back along ``needs``.

    A call waits for those it needs.  In each round it learns the steps of the settled
    ones, and where one of them waits for a single call, it waits for that one instead, so
    that long chains take few rounds.  A chain of calls that each need several open ones
    takes as many rounds as it has such calls.  Unknown needs do not count.  Calls that need each
    other in a circle, and those that need such calls, have no order and get a null step.
    """
    key = ["conv_id", "call_id"]
    known = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("need"))
    needs = calls.select(*key, F.explode("needs").alias("n")).join(known, (F.col("conv_id") == F.col("c")) & (F.col("n") == F.col("need")))
    waits = needs.groupBy(*key).agg(F.collect_set(F.struct("need", F.lit(1).cast("long").alias("more"))).alias("waits"))
    now = checkpointed(calls.select(*key, F.lit(0).cast("long").alias("step")).join(waits, key, "left"))
    settled, waiting = now.where("waits is null"), now.where("waits is not null")
    left = waiting.count()
    while left:
        others = settled.unionByName(waiting).select(
            F.col("conv_id").alias("c"), F.col("call_id").alias("need"), F.col("step").alias("their_step"), F.col("waits").alias("theirs")
        )
        asked = waiting.select(*key, "step", F.explode("waits").alias("wait"))
        asked = asked.join(others, (F.col("conv_id") == F.col("c")) & (F.col("wait.need") == F.col("need")))
        is_link = F.size("theirs") == 1
        onward = F.struct(F.col("theirs")[0]["need"].alias("need"), (F.col("theirs")[0]["more"] + F.col("wait.more")).alias("more"))
        found = asked.select(
            *key,
            F.when(F.col("theirs").isNull() | is_link, F.greatest("step", F.col("their_step") + F.col("wait.more"))).otherwise(F.col("step")).alias("step"),
            F.when(is_link, onward).when(F.col("theirs").isNotNull(), F.col("wait")).alias("wait"),
        )
        # Of several ways to one call, the longest counts.
        found = found.groupBy(*key, "wait.need").agg(F.max("step").alias("step"), F.max("wait").alias("wait"))
        found = found.groupBy(*key).agg(F.max("step").alias("step"), F.collect_list("wait").alias("waits"))
        now = checkpointed(found.withColumn("waits", F.when(F.size("waits") > 0, F.col("waits"))))
        settled, waiting = settled.unionByName(now.where("waits is null")), now.where("waits is not null")
        before, left = left, waiting.count()
        if left == before:
            break
    return settled.select(*key, "step").unionByName(waiting.select(*key, F.lit(None).cast("long").alias("step")))


def _kind(value: F.Column) -> F.Column:
    """The type of a parsed value without its parameters; empty for SQL null."""
    return F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit(""))


def argument_problem(arguments: F.Column, fields: F.Column, required: F.Column) -> F.Column:
    """The first way in which arguments miss a schema, or null.

    ``fields`` maps field names to JSON schema types, ``required`` lists the fields that
    must be there.
    """
    types = F.from_json(arguments, "map<string,variant>")
    names = F.array_sort(F.map_keys(types))
    allowed = F.create_map(*[x for name, kinds in TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))])
    missing = F.array_sort(F.array_except(required, names))
    unknown = F.array_except(names, F.map_keys(fields))

    def is_whole(value: F.Column) -> F.Column:
        """Whether a number with an exponent is an integer, as 1e3 is."""
        return (_kind(value) == "DOUBLE") & (F.try_variant_get(value, "$", "double") % 1 == 0)

    fits = F.map_filter(
        types, lambda name, value: F.array_contains(allowed[fields[name]], _kind(value)) | ((fields[name] == "integer") & is_whole(value))
    )
    wrong = F.array_except(names, F.array_union(F.map_keys(fits), unknown))
    return (
        F.when(_kind(F.try_parse_json(arguments)) != "OBJECT", F.lit("arguments are not an object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing: "), missing[0]))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown: "), unknown[0]))
        .when(F.size(wrong) > 0, F.concat(F.lit("wrong type: "), wrong[0]))
    )


def _paired(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Every different call and result, each result beside its call: ``conv_id, call_id, occurrence, call, result, n_calls, n_results``.

    Calls of an id that follow each other without a result between them form a group with
    the results up to the next call.  Within it they pair up in order; where calls outnumber
    the results, the first ones have none.
    """
    key = ["conv_id", "call_id"]
    call, result = F.struct("turn", "name", "arguments", "needs"), F.struct("turn", "content")
    events = calls.select(*key, "turn", F.lit(0).alias("side"), call.alias("call")).unionByName(
        results.select(*key, "turn", F.lit(1).alias("side"), result.alias("result")), allowMissingColumns=True
    )
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    is_call = F.col("side") == 0
    alone = events.where(~has_key).select(
        *key, F.lit(1).alias("occurrence"), "call", "result", is_call.cast("long").alias("n_calls"), (~is_call).cast("long").alias("n_results")
    )
    events = events.where(has_key).groupBy(*key, "turn", "side", "call", "result").agg(F.count("*").alias("copies"))
    of_id = Window.partitionBy(*key)
    in_order = of_id.orderBy("turn", "side", "call", "result")
    events = events.withColumns(
        {
            "n_calls": F.sum(F.when(is_call, F.col("copies")).otherwise(0)).over(of_id),
            "n_results": F.sum(F.when(is_call, 0).otherwise(F.col("copies"))).over(of_id),
            "starts": (is_call & (F.lag("side").over(in_order) == 1)).cast("int"),
        }
    )
    events = events.withColumn("group", F.sum(F.coalesce("starts", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    of_group = Window.partitionBy(*key, "group")
    surplus = F.sum(F.when(is_call, 1).otherwise(-1)).over(of_group)
    place = F.row_number().over(Window.partitionBy(*key, "group", "side").orderBy("turn", "call", "result"))
    events = events.withColumn("surplus", surplus).withColumn("place", place + F.when(is_call, 0).otherwise(F.greatest("surplus", F.lit(0))))
    pairs = events.groupBy(*key, "group", "place", "n_calls", "n_results").agg(F.max("call").alias("call"), F.max("result").alias("result"))
    occurrence = F.row_number().over(of_id.orderBy("group", "place"))
    return pairs.select(*key, occurrence.alias("occurrence"), "call", "result", "n_calls", "n_results").unionByName(alone)


def _needed_calls(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, needs`` where all ids tell repeated calls apart, from ``conv_id, call_id, occurrence, call``.

    A call needs the last one of each id up to its turn, or the first one if all come later.
    """
    node = F.concat_ws(":", "occurrence", "call_id")
    needs = F.col("need")
    made = calls.select("conv_id", F.col("call_id").alias("id"), "call.turn", F.lit(1).alias("side"), node.alias("node"), "occurrence")
    asked = calls.withColumn("need", F.explode(F.array_distinct("call.needs"))).where(needs.isNotNull()).select(
        "conv_id", needs.alias("id"), "call.turn", F.when(needs == F.col("call_id"), 0).otherwise(2).alias("side"), node.alias("by")
    )
    in_order = Window.partitionBy("conv_id", "id").orderBy("turn", "side", "occurrence")
    before = F.last("node", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("node", ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    found = made.unionByName(asked, allowMissingColumns=True).withColumn("needs", F.coalesce(before, after)).where("by is not null")
    found = found.groupBy("conv_id", "by").agg(F.collect_set("needs").alias("needs"))
    return calls.select("conv_id", node.alias("call_id")).join(found.select("conv_id", F.col("by").alias("call_id"), "needs"), ["conv_id", "call_id"], "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, with its result, its step and its canonical JSON.

    Reads ``conv_id, turn, call_id, name, arguments`` (JSON text) and ``needs`` (the id of
    the call whose result it uses, an array of such ids, or null) of the calls, ``conv_id, turn, call_id,
    content`` of the results, and ``name, fields`` (map of field to JSON schema type) and
    ``required`` (array) of the tools; more columns are ignored.

    Returns ``conv_id, call_id, occurrence, step, turn, name, status, problem, n_calls,
    n_results, message``.  ``status`` is ``linked``, ``no_result``, ``no_call`` (a result
    alone) or ``circular``; ``problem`` says how the arguments miss the schema.  Where an id
    comes several times, every different call has a row, numbered by ``occurrence``, and so
    has every result without a call; the counts are those of the id.  Rows without
    conversation or call id cannot be linked: each gives a row of its own.  ``message`` is
    null for a result alone.
    """
    key = ["conv_id", "call_id"]
    if not isinstance(calls.schema["needs"].dataType, ArrayType):
        calls = calls.withColumn("needs", F.array("needs"))
    pairs = checkpointed(_paired(calls, results))
    order = steps(_needed_calls(pairs.where("call is not null and conv_id is not null and call_id is not null")))
    order = order.select("conv_id", F.col("call_id").alias("node"), "step")
    linked = pairs.withColumn("node", F.concat_ws(":", "occurrence", "call_id")).join(order, ["conv_id", "node"], "left")
    schemas = tools.groupBy("name").agg(F.first(F.struct("fields", "required")).alias("schema"))
    linked = linked.join(schemas.withColumnRenamed("name", "tool"), F.col("call.name") == F.col("tool"), "left")
    problem = F.when(F.col("schema").isNull(), F.lit("unknown tool")).otherwise(
        argument_problem(F.col("call.arguments"), F.col("schema.fields"), F.col("schema.required"))
    )
    parts = F.struct(
        F.coalesce(F.try_parse_json("call.arguments"), F.to_variant_object(F.struct(F.col("call.arguments").alias("text")))).alias("arguments"),
        F.col("call_id").cast("string").alias("id"),
        F.col("call.name").alias("name"),
        F.coalesce(F.col("result.content"), F.lit(None).cast("string")).alias("result"),
    )
    status = (
        F.when(F.col("call").isNull(), "no_call")
        .when(F.col("step").isNull() & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(), "circular")
        .when(F.col("result").isNull(), "no_result")
        .otherwise("linked")
    )
    return linked.select(
        *key,
        "occurrence",
        "step",
        F.coalesce("call.turn", "result.turn").alias("turn"),
        F.col("call.name").alias("name"),
        status.alias("status"),
        F.when(F.col("call").isNotNull(), problem).alias("problem"),
        "n_calls",
        "n_results",
        F.when(F.col("call").isNotNull(), plain_numbers(F.to_json(parts))).alias("message"),
    )
