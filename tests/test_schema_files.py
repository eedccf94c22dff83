"""Exports in the schema of a file, and drafted schema files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from recordflow.plans.schema_files import read_schema, schema_draft_job, schema_file_export_job

T0 = dt.datetime(2026, 3, 1)
VOTES = "export_id bigint, exported_at timestamp, record map<string,string>"


def schema_file(folder: str, fields: list[dict]) -> str:
    path = f"{folder}/votes.avsc"
    with open(path, "w") as f:
        json.dump({"type": "record", "name": "V", "fields": fields}, f, indent=2)
    return path


def test_records_take_the_columns_and_defaults_of_the_file(spark, workdir):
    rows = [{"id": "1", "n": "5"}, {"id": "2"}, {"id": "3", "n": None}, {"id": "x"}, {"Id": "4"}, {"id": "5", "n": " 5", "s": ""}, {"id": "1", "n": "5"}]
    spark.createDataFrame([(1, T0, r) for r in rows], VOTES).write.parquet(f"{workdir}/vote_rows.parquet")
    fields = [{"name": "id", "type": "long"}, {"name": "n", "type": ["int", "null"], "default": 7}, {"name": "s", "type": ["null", "string"]}]
    got = schema_file_export_job(spark, workdir, schema_file(workdir, fields), f"{workdir}/out")
    assert got.dtypes == [("id", "bigint"), ("n", "int"), ("s", "string")]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 5, None), (1, 5, None), (2, 7, None), (3, None, None)]
    problems = [r["problem"] for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()]
    assert sorted(problems) == ["id: missing", "id: not of type long", "n: not of type int"]


def test_unsupported_types_fail_before_anything_is_written(spark, workdir):
    path = schema_file(workdir, [{"name": "id", "type": "bytes"}])
    with pytest.raises(ValueError, match="unsupported type"):
        schema_file_export_job(spark, workdir, path, f"{workdir}/out")


def test_a_draft_describes_the_records_and_can_be_read(spark, workdir):
    rows = [{"id": "1", "a": "x", "b": None}, {"id": "2", "a": "3"}, {"id": "3", "a": "4", "b": "5"}]
    spark.createDataFrame([(1, T0, r) for r in rows], VOTES).write.parquet(f"{workdir}/vote_rows.parquet")
    got = schema_draft_job(spark, workdir, f"{workdir}/draft.avsc").collect()
    assert sorted(map(tuple, got)) == [("a", 3, 0, 2, "string", False), ("b", 2, 1, 1, "long", True), ("id", 3, 0, 3, "long", False)]
    assert [(f.name, f.type, f.nullable) for f in read_schema(spark, f"{workdir}/draft.avsc")] == [
        ("a", "string", False),
        ("b", "long", True),
        ("id", "long", False),
    ]
