"""Splitting, trimming and strict number parsing of delimited fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import (
    parse_decimal,
    parse_int32,
    parse_unsigned,
    render_line,
    split_fields,
    trim_control,
)
from recordflow.functions.time import parse_export_timestamp


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,b,,", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        (",,,", []),
        ("", [""]),
        ("a,b,\r", ["a", "b", "\r"]),
        ('7,"a,b"', ["7", '"a', 'b"']),
        ("7, ", ["7", " "]),
        ("7,", ["7"]),
    ],
)
def test_split_drops_trailing_empty_fields_only(spark, line, fields):
    assert one(spark, line, split_fields) == fields


def test_split_with_regex_special_delimiter(spark):
    assert one(spark, "a|b||", lambda c: split_fields(c, "|")) == ["a", "b"]
    assert one(spark, "a::b::::", lambda c: split_fields(c, "::")) == ["a", "b"]


def test_trim_removes_ascii_controls_but_not_unicode_spaces(spark):
    assert one(spark, "\t a b\x00 \r", trim_control) == "a b"
    assert one(spark, " wide", trim_control) == " wide"


@pytest.mark.parametrize(
    "text, value",
    [
        ("00123", 123),
        ("+7", 7),
        ("-2147483648", -2147483648),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("1.5", None),
        ("1e3", None),
        ("", None),
        ("+", None),
        ("１２", None),
        ("1 2", None),
        ("12\x7f", None),
        ("T12", None),
    ],
)
def test_int32_is_sign_and_ascii_digits_in_range(spark, text, value):
    assert one(spark, text, parse_int32) == value


@pytest.mark.parametrize(
    "text, value",
    [("249.37", 249.37), ("2147483648", 2147483648.0), ("-87", -87.0), ("1e3", 1000.0), (".5", 0.5),
     ("NaN", None), ("Infinity", None), ("２５０", None), ("", None), ("1d", None), ("0x10", None)],
)
def test_decimal_is_plain_number(spark, text, value):
    assert one(spark, text, parse_decimal) == value


@pytest.mark.parametrize("text, value", [("12", 12), (" 2", None), ("+2", None), ("up", None), ("", None)])
def test_unsigned_rejects_sign_and_spaces(spark, text, value):
    assert one(spark, text, lambda c: parse_unsigned(c, "bigint")) == value


def test_render_prints_null_and_keeps_empty(spark):
    df = spark.createDataFrame([(3, "fish tank (small)", 250, None), (5, "", 1, "x")], "a int, b string, c int, d string")
    got = [r[0] for r in df.select(render_line("a", "b", "c", "d")).collect()]
    assert got == ["3,fish tank (small),250,null", "5,,1,x"]


@pytest.mark.parametrize(
    "text, ok",
    [("2026-03-04 00:00:00 UTC", True), ("2026-02-30 00:00:00 UTC", False), ("2026-03-04T00:00:00Z", False),
     ("2026-03-04", False), ("n/a", False), ("", False), ("2026-03-04 24:00:00 UTC", False),
     ("2026-03-04 00:00:00 PST", False), ("2026-03-04  00:00:00 UTC", False)],
)
def test_export_timestamp_accepts_only_its_own_format(spark, text, ok):
    assert (one(spark, text, parse_export_timestamp) is not None) == ok


def test_export_timestamp_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, "2026-03-04 00:00:00 UTC", lambda c: F.unix_seconds(parse_export_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1772582400
