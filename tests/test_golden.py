"""The catalog report for the sample delivery, against the known output file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StructType

from recordflow.plans import catalog
from tests.conftest import PRODUCT_FILE, TYPE_FILE

# The known report for the sample delivery: header first, body in any order.
GOLDEN_HEADER = "ProductId, ProductName, Price, ProductType"
GOLDEN_BODY = [
    "4,Microwave,260,electric",
    "3,fish tank (small),250,null",
    "1,chair,100,furniture",
    "2,table,200,furniture",
]


def test_catalog_report_matches_golden(spark, sample_dir, workdir):
    out = os.path.join(workdir, "out")
    rows = catalog.catalog_join_job(spark, sample_dir, out)
    assert sorted(r["text"] for r in rows.collect()) == sorted(GOLDEN_BODY)
    with open(os.path.join(out, "products.csv"), encoding="utf-8") as f:
        content = f.read()
    lines = content.split("\n")
    assert content.endswith("\n")
    assert lines[0] == GOLDEN_HEADER
    assert sorted(lines[1:-1]) == sorted(GOLDEN_BODY)


def test_catalog_rerun_replaces_report_whole(spark, sample_dir, workdir):
    out = os.path.join(workdir, "out")
    catalog.catalog_join_job(spark, sample_dir, out)
    catalog.catalog_join_job(spark, sample_dir, out)
    with open(os.path.join(out, "products.csv"), encoding="utf-8") as f:
        lines = f.read().split("\n")
    assert len(lines) == 6 and lines[0] == GOLDEN_HEADER
    leftovers = [n for n in os.listdir(out) if n.startswith("._staging")]
    assert leftovers == []


def test_strict_modes_pass_clean_input_and_fail_dirty(spark, sample_dir, data_root):
    from pyspark.errors import PySparkException

    from recordflow.plans import ingest, votes

    for strict in (ingest.typed_ingest_strict, ingest.type_ingest_strict, ingest.extract_numeric_strict,
                   votes.record_conform_strict):
        assert strict(spark, sample_dir).count() >= 2
    dirty = os.path.join(data_root, "sf0.001")
    for strict in (ingest.typed_ingest_strict, ingest.type_ingest_strict, ingest.extract_numeric_strict,
                   votes.record_conform_strict):
        with pytest.raises(PySparkException):
            strict(spark, dirty).count()
    with pytest.raises(ValueError, match="unparsable line"):
        catalog.run_catalog_job(spark, dirty, os.path.join(sample_dir, "strict-out"), strict=True)
    assert not os.path.exists(os.path.join(sample_dir, "strict-out"))


def test_command_line_runs_a_job(spark, sample_dir, workdir, capsys):
    from recordflow.__main__ import main

    out = os.path.join(workdir, "cli")
    assert main(["catalog", "--data", sample_dir, "--out", out], spark) == 4
    assert "catalog: 4 rows" in capsys.readouterr().out
    assert os.path.exists(os.path.join(out, "products.csv"))


@pytest.fixture()
def delivered(workdir):
    """The sample delivery as text files: (products, types)."""
    paths = []
    for name, lines in (("sample products.csv", PRODUCT_FILE), ("product_types.csv", TYPE_FILE)):
        paths.append(os.path.join(workdir, name))
        with open(paths[-1], "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return paths


def report_of(out, name="products.csv"):
    with open(os.path.join(out, name), encoding="utf-8") as f:
        head, *body = f.read().splitlines()
    return head, sorted(body)


def test_command_line_reads_delivered_text_files(spark, delivered, workdir):
    from recordflow.__main__ import main

    out = os.path.join(workdir, "from-text")
    assert main(["catalog", "--products", delivered[0], "--types", delivered[1], "--out", out], spark) == 4
    assert report_of(out) == (GOLDEN_HEADER, sorted(GOLDEN_BODY))
    with pytest.raises(SystemExit):
        main(["catalog", "--products", delivered[0], "--out", out], spark)


def test_text_files_keep_their_names_and_line_numbers(spark, delivered, workdir):
    from recordflow.plans import ingest
    from recordflow.sources import tables

    folder = ingest.load_text_files(spark, *delivered, os.path.join(workdir, "tables"))
    rows = tables.product_lines(spark, folder).collect()
    assert {(r["file"], r["line_no"], r["line"]) for r in rows} == {
        ("sample products.csv", i + 1, line) for i, line in enumerate(PRODUCT_FILE)
    }
    assert len({r["line_id"] for r in rows}) == len(rows) and all(r["arrived_at"] for r in rows)


def test_report_over_other_layouts(spark, delivered, workdir):
    from recordflow.plans.layout_join import join_report

    types = "ProductTypeId int, ProductType string"
    products = "ProductId int, ProductName string, ProductTypeId int, Price double"
    with open(delivered[0], "a", encoding="utf-8") as f:
        f.write("5, lamp, 5, cheap\n")
    out = os.path.join(workdir, "layout")
    join_report(
        spark, (delivered[1], StructType.fromDDL(types)), (delivered[0], StructType.fromDDL(products)),
        ("ProductTypeId", "ProductTypeId"), ["ProductType", "ProductTypeId", "Price"], out,
    )
    assert report_of(out, "report.csv") == (
        "ProductType, ProductTypeId, Price",
        ["electric,5,260.0", "furniture,1,100.0", "furniture,1,200.0", "null,3,250.0"],
    )
    assert [r["problem"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_Price"]


def test_full_join_report_lists_unused_types(spark, sample_dir, workdir):
    out = os.path.join(workdir, "full")
    catalog.catalog_full_join_job(spark, sample_dir, out)
    assert report_of(out) == (GOLDEN_HEADER, sorted([*GOLDEN_BODY, "null,null,null,fish tank"]))
