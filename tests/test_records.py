"""Header filtering, typed parsing, keying, price extraction and quarantine."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from recordflow.operators import records
from tests.conftest import LINE_SCHEMA, line_rows


def lines_df(spark, lines):
    return spark.createDataFrame(line_rows(lines), LINE_SCHEMA)


def test_header_filter_drops_empty_and_any_line_containing_header(spark):
    header = records.PRODUCT_HEADER
    lines = ["", header, "1, a, 1, 10", "x " + header + " y", "   ", "\r", header + "\r", "productid, productname, producttypeid, price"]
    kept = [r["line"] for r in records.header_filter(lines_df(spark, lines)).orderBy("line_id").collect()]
    assert kept == ["1, a, 1, 10", "   ", "\r", "productid, productname, producttypeid, price"]


def parse(spark, lines):
    return {r["line_id"]: r for r in records.parse_products(lines_df(spark, lines)).collect()}


def test_products_parse_and_problems(spark):
    lines = [
        "1, chair, 1, 100",  # plain
        "6, lamp, 1, 40, extra",  # fifth field ignored
        "6, lamp, 1",  # too few fields
        "251,\tLow GLASS lamp\t, 13 ,\t439 ",  # tab padding trimmed
        "7, x, 1, 1.5",  # decimal price
        "8, x, 2147483648, 5",  # type id out of range
        "x9, y, 1, 5",  # bad id
        "00123, , 7, -5",  # leading zeros, empty name, negative price
        "3, n, 4, 2,",  # trailing comma
        "   ",  # spaces only
        "10, wide, 1, ２５０",  # full-width digits
        "11, CR, 1, 12\r",  # CR at the end is trimmed
    ]
    got = parse(spark, lines)
    assert (got[1]["ProductId"], got[1]["ProductName"], got[1]["ProductTypeId"], got[1]["Price"]) == (1, "chair", 1, 100)
    assert got[2]["problem"] is None and got[2]["Price"] == 40
    assert got[3]["problem"] == "too_few_fields" and got[3]["ProductId"] is None
    assert (got[4]["ProductName"], got[4]["ProductTypeId"], got[4]["Price"]) == ("Low GLASS lamp", 13, 439)
    assert got[5]["problem"] == "bad_price" and got[5]["ProductName"] is None
    assert got[6]["problem"] == "bad_type_id"
    assert got[7]["problem"] == "bad_product_id"
    assert (got[8]["ProductId"], got[8]["ProductName"], got[8]["Price"]) == (123, "", -5)
    assert got[9]["problem"] is None and got[9]["Price"] == 2
    assert got[10]["problem"] == "too_few_fields"
    assert got[11]["problem"] == "bad_price"
    assert got[12]["Price"] == 12


def test_types_parse(spark):
    got = {r["line_id"]: r for r in records.parse_types(lines_df(spark, ["7, ", "7,", '7,"a,b"', "T12, x", "7, a, extra", " 9 ,\tname\r"])).collect()}
    assert (got[1]["ProductTypeId"], got[1]["ProductType"], got[1]["problem"]) == (7, "", None)
    assert got[2]["problem"] == "too_few_fields"
    assert got[3]["ProductType"] == '"a'
    assert got[4]["problem"] == "bad_type_id"
    assert got[5]["ProductType"] == "a"
    assert (got[6]["ProductTypeId"], got[6]["ProductType"]) == (9, "name")


def test_strict_mode_fails_on_first_problem_even_when_counting(spark):
    parsed = records.parse_products(lines_df(spark, ["1, a, 1, 1", "2, b, 1"]))
    with pytest.raises(PySparkException, match="unparsable line 2"):
        records.fail_on_problem(parsed, "products").count()
    assert records.fail_on_problem(records.parse_products(lines_df(spark, ["1, a, 1, 1"])), "p").count() == 1


def test_key_by_field_keeps_raw_fields(spark):
    lines = ["1, chair, 1, 100", " 2 , t, 1, 200, extra\r", "3, x, 1", "x, y, 1, 2", "4, a, 1, 5\r"]
    got = {r["line_id"]: r for r in records.key_by_field(lines_df(spark, lines), 0, 4).collect()}
    assert (got[1]["key"], got[1]["value"]) == (1, "1, chair, 1, 100")
    assert (got[2]["key"], got[2]["value"]) == (2, " 2 , t, 1, 200")
    assert got[3]["problem"] == "too_few_fields" and got[3]["value"] is None
    assert got[4]["problem"] == "bad_key"
    assert got[5]["value"] == "4, a, 1, 5\r"
    by_type = {r["line_id"]: r["key"] for r in records.key_by_field(lines_df(spark, lines[:1]), 2, 4).collect()}
    assert by_type == {1: 1}


def test_extract_numeric_one_row_per_line(spark):
    lines = ["1, a, 1, 249.37", "2, b, 1, 2147483648", "3, c, 1", "4, d, 1, ２", "5, e, 1, 1e2"]
    got = {r["line_id"]: (r["price"], r["problem"]) for r in records.extract_numeric(lines_df(spark, lines)).collect()}
    assert got == {1: (249.37, None), 2: (2147483648.0, None), 3: (None, "too_few_fields"), 4: (None, "bad_price"), 5: (100.0, None)}


def test_report_lines_keep_raw_fields(spark):
    lines = ["3, fish tank (small), 3, 250", "1, a, 1", "2, b, 1, 5, more\r"]
    got = {r["line_id"]: r["report"] for r in records.report_lines(lines_df(spark, lines)).collect()}
    assert got == {1: "product info: 3, fish tank (small), 3, 250", 3: "product info: 2, b, 1, 5"}


def test_quarantine_law(spark):
    lines = [records.PRODUCT_HEADER, "", "1, a, 1, 1", "2, b", "   ", "3, c, 1, 1.5", "1, a, 1, 1"]
    df = lines_df(spark, lines)
    bad = records.quarantine_products(df)
    good = records.valid(records.parse_products(records.header_filter(df)))
    kept = records.header_filter(df)
    assert bad.count() + good.count() == kept.count()
    assert bad.join(good, "line_id").count() == 0
    assert {r["problem"] for r in bad.collect()} == {"too_few_fields", "bad_price"}
    assert set(bad.columns) == {"line_id", "file", "line_no", "line", "problem"}


def test_parse_any_schema(spark):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("label", T.StringType()), T.StructField("weight", T.DoubleType()),
    ])
    fields = records.fields_from_schema(schema)
    lines = ["9000000000, a, 2.5", "1, b, x", "x, c, 1", "2, d"]
    got = {r["line_id"]: tuple(r)[1:] for r in records.parse_delimited(lines_df(spark, lines), fields).collect()}
    assert got == {1: (9000000000, "a", 2.5, None), 2: (None, None, None, "bad_weight"),
                   3: (None, None, None, "bad_id"), 4: (None, None, None, "too_few_fields")}
    with pytest.raises(ValueError):
        records.fields_from_schema(T.StructType([T.StructField("d", T.DateType())]))


def test_price_history_in_delivery_order(spark, workdir):
    import datetime as dt

    from recordflow.plans import ingest

    day = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [
        (1, "b.csv", 2, day[1], "7, chair, 1, 2147483647"),
        (2, "a.csv", 5, day[0], "7, chair, 1, -5"),
        (3, "c.csv", 1, day[2], "7, chair, 1, 9"),
        (4, "b.csv", 1, day[1], "8, desk, 1, 3"),
    ]
    schema = "line_id bigint, file string, line_no int, arrived_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/product_lines.parquet")
    got = ingest.product_price_history(spark, workdir).select(
        "product_id", "version", "line_id", "price", "previous_price", "price_change"
    )
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (7, 1, 2, -5, None, None),
        (7, 2, 1, 2147483647, -5, 2147483652),
        (7, 3, 3, 9, 2147483647, -2147483638),
        (8, 1, 4, 3, None, None),
    ]


def test_catalog_changes_since_a_time(spark, workdir):
    import datetime as dt

    from recordflow.plans import catalog

    old, new = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", 1, old, "1, chair, 1, 10"),
        (2, "a", 2, old, "1, chair, 1, 12"),
        (3, "b", 1, new, "1, Chair, 1, 12"),
        (4, "a", 3, old, "2, desk, 1, 5"),
        (5, "b", 2, new, "2, desk, 1, 6"),
        (6, "b", 3, new, "2, desk, 1, 5"),
        (7, "b", 4, new, "3, lamp, 2, 7"),
    ]
    schema = "line_id bigint, file string, line_no int, arrived_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/product_lines.parquet")
    assert sorted(map(tuple, catalog.catalog_changes_job(spark, workdir).collect())) == [
        (1, "changed", "Chair", 1, 12, "chair", 1, 12),
        (3, "new", "lamp", 2, 7, None, None, None),
    ]
