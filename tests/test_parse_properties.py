"""Property tests: the Spark parser agrees with a plain statement of the rules on
generated lines full of odd characters, and results do not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.operators import records
from tests.conftest import LINE_SCHEMA

CONTROL = "".join(chr(c) for c in range(0x21))


def py_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_int(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def py_parse(line: str):
    f = py_split(line)
    if len(f) < 4:
        return (None, None, None, None, "too_few_fields")
    t = [x.strip(CONTROL) for x in f[:4]]
    pid, ptype, price = py_int(t[0]), py_int(t[2]), py_int(t[3])
    for value, label in ((pid, "bad_product_id"), (ptype, "bad_type_id"), (price, "bad_price")):
        if value is None:
            return (None, None, None, None, label)
    return (pid, t[1], ptype, price, None)


FIELD = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.sampled_from(["", " ", "\t", "007", "+5", "-0", "1.5", "1e3", "２５", "  9", "T12", '"a', "x\r", "\x7f1"]),
    st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x3000, blacklist_characters="\n,"), max_size=8),
)
PAD = st.sampled_from(["", " ", "\t", "\r", " \t"])
LINE = st.builds(
    lambda fields, pads, tail: ",".join(p + f + q for f, (p, q) in zip(fields, pads)) + tail,
    st.lists(FIELD, min_size=0, max_size=6),
    st.lists(st.tuples(PAD, PAD), min_size=6, max_size=6),
    st.sampled_from(["", ",", ",,", "\r", ", "]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=40))
def test_product_parse_matches_the_rules(spark, lines):
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], LINE_SCHEMA)
    got = {
        r["line_id"]: (r["ProductId"], r["ProductName"], r["ProductTypeId"], r["Price"], r["problem"])
        for r in records.parse_products(df).collect()
    }
    assert got == {i: py_parse(line) for i, line in enumerate(lines)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=60), parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], LINE_SCHEMA)
    one = sorted(map(tuple, records.key_by_field(df.coalesce(1), 0, 4).collect()), key=lambda r: r[0])
    many = sorted(map(tuple, records.key_by_field(df.repartition(parts), 0, 4).collect()), key=lambda r: r[0])
    assert one == many


def py_decimal(text: str):
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) is None:
        return None
    return float(text)


def py_extract(line: str):
    f = py_split(line)
    if len(f) < 4:
        return (None, "too_few_fields")
    value = py_decimal(f[3].strip(CONTROL))
    return (value, None) if value is not None else (None, "bad_price")


def py_key(line: str, key_index: int, width: int):
    f = py_split(line)
    if len(f) < max(width, key_index + 1):
        return (None, None, "too_few_fields")
    key = py_int(f[key_index].strip(CONTROL))
    if key is None:
        return (None, None, "bad_key")
    return (key, ",".join(f[:width]), None)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=40))
def test_extract_and_key_match_the_rules(spark, lines):
    df = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], LINE_SCHEMA)
    prices = {r["line_id"]: (r["price"], r["problem"]) for r in records.extract_numeric(df).collect()}
    assert prices == {i: py_extract(line) for i, line in enumerate(lines)}
    keyed = {r["line_id"]: (r["key"], r["value"], r["problem"]) for r in records.key_by_field(df, 2, 4).collect()}
    assert keyed == {i: py_key(line, 2, 4) for i, line in enumerate(lines)}
