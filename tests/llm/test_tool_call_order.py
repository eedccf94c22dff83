"""The order of tool calls with several needs, and one form for every number.  The calls are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordflow.llm import tool_calls

CALLS = "conv_id long, call_id string, needs array<string>"


def plain_steps(needs: dict[str, list[str]]) -> dict[str, int | None]:
    """Settle calls one after another, until none is left or all others wait in circles."""
    found: dict[str, int | None] = {}
    while True:
        ready = [c for c in needs if c not in found and all(n in found for n in needs[c] if n in needs)]
        if not ready:
            return found | {c: None for c in needs if c not in found}
        for c in ready:
            found[c] = max((found[n] + 1 for n in needs[c] if n in needs), default=0)


@pytest.mark.parametrize("circles", [False, True])
def test_steps_equal_settling_one_by_one(spark, circles):
    draw = random.Random(4)
    talks = {0: {str(i): [str(i - 1)] for i in range(70)}, 1: {"a": ["a"], "b": ["a", "c"], "c": []}}
    for talk in range(2, 12):
        reach = 12 if circles else None
        talks[talk] = {str(i): [str(draw.randrange(reach or max(i, 1))) for _ in range(draw.randrange(3))] if i else [] for i in range(12)}
    rows = [(talk, call, needs) for talk, calls in talks.items() for call, needs in calls.items()]
    found = tool_calls.steps(spark.createDataFrame(rows, CALLS)).collect()
    assert len(found) == len(rows)
    expected = {(talk, call): step for talk, calls in talks.items() for call, step in plain_steps(calls).items()}
    assert {(r.conv_id, r.call_id): r.step for r in found} == expected


def test_each_number_has_one_form(spark):
    same = {
        "1": ["1", "1.0", "1e0", "10e-1"],
        "-25000000000": ["-25000000000", "-2.5e10"],
        "0.00015": ["0.00015", "1.5e-4"],
        "12345678.5": ["12345678.5", "1.23456785e7"],
        "0": ["0", "0.0", "0e0"],
    }
    text = '"1.0E5, \\\\" : "[1e0]\\""'
    rows = [(want, f'{{"b": [{form}, {{"c": {form}}}], "a": {text}}}'.replace(' : ', ', "d": ')) for want, forms in same.items() for form in forms]
    frame = spark.createDataFrame(rows, "want string, json string")
    for row in frame.withColumn("got", tool_calls.plain_numbers(F.to_json(F.parse_json("json")))).collect():
        assert row.got == '{"a":"1.0E5, \\\\","b":[%s,{"c":%s}],"d":"[1e0]\\""}' % (row.want, row.want)


def test_no_calls_and_clashing_columns(spark):
    calls = "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>, step long, node string, schema string"
    results = "conv_id long, turn int, call_id string, content string, needs string"
    tools = spark.createDataFrame([("f", {"x": "integer"}, ["x"])], "name string, fields map<string,string>, required array<string>")
    none = spark.createDataFrame([], calls), spark.createDataFrame([], results)
    assert tool_calls.link_tool_calls(*none, tools).count() == 0
    rows = [(1, 0, "a", "f", '{"x": 1e0}', None, 9, "n", "s"), (1, 1, "b", "f", '{"x": 2}', ["a", None, "z"], 9, "n", "s"), (1, 2, "c", "f", "{}", ["a", "b"], 9, "n", "s")]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, calls), none[1], tools).collect()
    assert {(r.call_id, r.step, r.status, r.problem) for r in found} == {
        ("a", 0, "no_result", None), ("b", 1, "no_result", None), ("c", 2, "no_result", "missing: x")
    }
