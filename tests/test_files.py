"""Text scans keep lines whole; report writers publish one complete file with its header."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from recordflow.sources.text import read_lines, read_numbered_lines


def write_files(root, files: dict[str, list[str]]):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def test_scan_keeps_every_physical_line(spark, workdir):
    files = {
        "landing/a/batch-1.csv": ["ProductId, ProductName, ProductTypeId, Price", "1, a, 1, 2", "", "   ", "1, a, 1, 2"],
        "landing/b/batch-2.csv": ["h\r", "2, b\r", "\r", "tête, テーブル"],
    }
    write_files(workdir, files)
    got = Counter(tuple(r) for r in read_lines(spark, workdir).collect())
    expected = Counter((rel, line) for rel, lines in files.items() for line in lines)
    assert got == expected


def test_scan_keeps_byte_order_marks_when_asked(spark, workdir):
    long = [f"{i}, name {i}" for i in range(5000)]
    files = {
        "a b/marked.csv": ["\ufeffh", "\ufeffx", "", "h"],
        "long.csv": ["\ufeffh", *long],
        "plain.csv": ["h", "\ufeffx"],
        "only.csv": ["\ufeff"],
        "empty.csv": [],
    }
    write_files(workdir, files)
    with gzip.open(os.path.join(workdir, "packed.csv.gz"), "wb") as f:
        f.write("\ufeffh\nx\n".encode())
    files["packed.csv.gz"] = ["\ufeffh", "x"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = Counter(tuple(r) for r in read_lines(spark, workdir, byte_order_marks=True).collect())
        without = {tuple(r) for r in read_lines(spark, workdir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == Counter((rel, line) for rel, lines in files.items() for line in lines)
    assert ("long.csv", "h") in without and ("plain.csv", "\ufeffx") in without


def test_numbered_lines_follow_file_order_across_splits(spark, workdir):
    lines = [f"{i}, name {i}, {i % 7}, {i * 3}" for i in range(20000)]
    write_files(workdir, {"big.csv": lines, "small.csv": ["x", "y"]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_numbered_lines(spark, workdir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file"], {})[r["line_no"]] = r["line"]
    assert by_file["big.csv"] == {i + 1: line for i, line in enumerate(lines)}
    assert by_file["small.csv"] == {1: "x", 2: "y"}


def read(path):
    with open(path, encoding="utf-8", newline="") as f:
        return f.read()


def test_lines_report_round_trip(spark, data_root, workdir):
    from recordflow.plans import ingest

    folder = os.path.join(data_root, "sf0.01")
    back = ingest.write_lines_report(spark, folder, os.path.join(workdir, "lines"))
    rows = back.collect()
    header = [r["line"] for r in rows if r["ordinal"] == 0]
    assert header == ["ProductId, ProductName, ProductTypeId, Price"]
    assert sorted(r["ordinal"] for r in rows) == list(range(len(rows)))
    body = Counter(r["line"] for r in rows if r["ordinal"] > 0)
    assert body == Counter(r["line"] for r in ingest.header_filter(spark, folder).collect())


def test_scanned_file_names_are_those_on_disk(spark, workdir):
    from recordflow.sources.text import read_lines

    root = os.path.join(workdir, "a root é 100%25")
    os.makedirs(os.path.join(root, "sub dir"))
    for name in ("sub dir/x é.csv", "50%.csv"):
        with open(os.path.join(root, name), "w") as f:
            f.write("one\n")
    assert {r["file"] for r in read_lines(spark, root).collect()} == {"sub dir/x é.csv", "50%.csv"}


def test_a_failed_rename_is_an_error(spark, workdir):
    import pytest

    from recordflow.sinks.files import HadoopFiles

    with pytest.raises(Exception):
        HadoopFiles(spark).rename(os.path.join(workdir, "missing"), os.path.join(workdir, "x"))


def test_a_batch_cut_off_midway_is_written_anew(spark, workdir):
    from recordflow.streaming.publish import batch_folder, publish_batch, publish_batch_parts, read_batch

    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, kind string")
    tables = {k: os.path.join(workdir, k) for k in ("a", "b", "whole")}
    for table in tables.values():
        df.limit(1).select("x").write.parquet(batch_folder(table, 3))
        os.remove(os.path.join(batch_folder(table, 3), "_SUCCESS"))
    publish_batch_parts(df, "kind", {"a": tables["a"], "b": tables["b"]}, 3)
    assert publish_batch(df.select("x"), tables["whole"], 3) and not publish_batch(df.select("x"), tables["whole"], 3)
    schema = df.select("x").schema
    assert [sorted(r.x for r in read_batch(spark, t, 3, schema).collect()) for t in tables.values()] == [[1], [2], [1, 2]]
