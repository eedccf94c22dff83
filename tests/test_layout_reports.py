"""A joined report for record layouts that are given as data."""

from __future__ import annotations

from pyspark.sql import types as T

from recordflow.plans.layout_join import join_report

SHOPS = ["shop|town", "1|Ulm", "2| Bonn ", "x|Kiel", ""]
SALES = ["sale|shop|note", "10|2|a, b", "11|3|new", "12|1|", "9000000000|1|x"]


def test_layouts_delimiter_and_header_are_arguments(spark, workdir):
    for name, lines in (("shops", SHOPS), ("sales", SALES)):
        with open(f"{workdir}/{name}.txt", "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
    shops = T.StructType().add("shop", "long").add("town", "string")
    sales = T.StructType().add("sale", "long").add("shop", "long").add("note", "string")
    rows = join_report(
        spark, (f"{workdir}/shops.txt", shops), (f"{workdir}/sales.txt", sales), ("shop", "shop"), ["sale", "note", "town"],
        f"{workdir}/out", delimiter="|", header_gap="",
    )
    wanted = [(10, "a, b", "Bonn"), (11, "new", None), (9000000000, "x", "Ulm")]
    assert sorted(map(tuple, rows.collect())) == wanted
    with open(f"{workdir}/out/report.csv") as file:
        lines = file.read().split("\n")
    assert lines[0] == "sale|note|town" and sorted(lines[1:-1]) == ["10|a, b|Bonn", "11|new|null", "9000000000|x|Ulm"]
    bad = {(r["line"], r["problem"]) for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()}
    assert bad == {("x|Kiel", "bad_shop"), ("12|1|", "too_few_fields")}
