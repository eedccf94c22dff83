"""Conforming loose vote records, checking them, and keeping the current record per id."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from recordflow.operators import conform as cf
from recordflow.operators import dedup
from recordflow.plans import votes

RECORD_SCHEMA = "export_id bigint, exported_at timestamp, record map<string,string>"
T0 = dt.datetime(2026, 3, 1)


def test_sample_votes_copy_by_name(spark, sample_dir):
    got = sorted(tuple(r) for r in votes.record_conform(spark, sample_dir).select(
        "id", "creation_date", "post_id", "vote_type_id", "problem").collect())
    assert got == [("1", "2019-10-28 00:00:00 UTC", "1", "1", None), ("2", "2019-10-29 00:00:00 UTC", "2", "2", None)]


def test_extra_missing_and_case(spark):
    rows = [
        (1, T0, {"id": "1", "post_id": " 5", "bounty_amount": "50"}),  # extra key, padded value kept
        (1, T0, {"Id": "2", "creation_date": "2026-01-01 00:00:00 UTC"}),  # Id is not id
        (1, T0, {"id": None, "post_id": "3"}),  # null value
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = [tuple(r) for r in cf.conform(df).select("id", "creation_date", "post_id", "problem").collect()]
    assert got == [("1", None, " 5", None), (None, "2026-01-01 00:00:00 UTC", None, "missing_required"),
                   (None, None, "3", "missing_required")]
    with pytest.raises(PySparkException, match="misses a required field"):
        cf.fail_on_missing(cf.conform(df)).count()


def test_typed_conform_strict_conversion(spark):
    rows = [
        (1, T0, {"id": "10", "creation_date": "2026-03-04 00:00:00 UTC", "post_id": "5", "vote_type_id": "2"}),
        (1, T0, {"id": "11", "vote_type_id": " 2"}),
        (1, T0, {"id": "12", "creation_date": "2026-02-30 00:00:00 UTC"}),
        (1, T0, {"id": "x"}),
        (1, T0, {"post_id": "5"}),
        (1, T0, {"id": "13", "post_id": ""}),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = [tuple(r) for r in cf.conform(df, cf.TYPED_VOTE_SCHEMA, null_when_problem=True).select(
        "id", "creation_date", "post_id", "vote_type_id", "problem").collect()]
    assert got[0] == (10, dt.datetime(2026, 3, 4), 5, 2, None)
    assert [g[4] for g in got[1:]] == ["bad_value", "bad_value", "bad_value", "missing_required", "bad_value"]
    assert all(g[:4] == (None, None, None, None) for g in got[1:])


def test_vote_checks_in_order(spark):
    rows = [
        (1, T0, {"creation_date": "bad"}),
        (1, T0, {"id": "1", "creation_date": "2026-03-04"}),
        (1, T0, {"id": "2", "creation_date": "2026-03-04 00:00:00 UTC", "post_id": "", "vote_type_id": "up"}),
        (1, T0, {"id": "3", "creation_date": "2026-03-04 00:00:00 UTC", "post_id": "7", "vote_type_id": "up"}),
        (1, T0, {"id": "4", "creation_date": "2026-03-04 00:00:00 UTC", "post_id": "7", "vote_type_id": "1"}),
        (1, T0, {"id": "5", "post_id": "7", "vote_type_id": "1"}),
    ]
    got = [r["problem"] for r in cf.vote_quarantine(cf.conform(spark.createDataFrame(rows, RECORD_SCHEMA))).collect()]
    assert got == ["missing_id", "bad_creation_date", "bad_post_id", "bad_vote_type_id", "bad_creation_date"]
    ts = {r["id"]: r["date_problem"] for r in cf.timestamp_check(cf.conform(spark.createDataFrame(rows, RECORD_SCHEMA))).collect()}
    assert ts["5"] == "missing_creation_date" and ts["1"] == "bad_creation_date" and ts["4"] is None


def brute_force_latest(rows):
    """The tie rules, applied in Python: latest export, larger batch, then smallest values (nulls first)."""
    by_id = {}
    for export_id, exported_at, rec in rows:
        by_id.setdefault(rec.get("id"), []).append((export_id, exported_at, rec))
    out = {}
    for vid, group in by_id.items():
        if vid is None:
            continue

        def key(item):
            export_id, exported_at, rec = item
            vals = [rec.get(k) for k in ("creation_date", "post_id", "vote_type_id")]
            return (-exported_at.timestamp(), -export_id, [(v is not None, v or "") for v in vals])

        best = sorted(group, key=key)[0]
        out[vid] = (best[2].get("creation_date"), best[2].get("post_id"), best[2].get("vote_type_id"), best[1], len(group))
    return out


def test_latest_per_key_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        rec = {"id": str(rng.randint(1, 60)), "post_id": rng.choice(["1", "2", None, ""]),
               "creation_date": rng.choice(["2026-01-01 00:00:00 UTC", "a", None]), "vote_type_id": rng.choice(["1", " 2", None])}
        rows.append((rng.randint(1, 4), T0 + dt.timedelta(hours=rng.randint(0, 3)), rec))
    rows += rows[:30]  # a batch delivered twice
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    conformed = cf.conform(df).where("id is not null")
    got = dedup.latest_per_key(conformed, "id", ["exported_at", "export_id"], ["creation_date", "post_id", "vote_type_id"],
                               ["creation_date", "post_id", "vote_type_id", "exported_at"])
    got = {r["id"]: (r["creation_date"], r["post_id"], r["vote_type_id"], r["exported_at"], r["copies"]) for r in got.collect()}
    assert got == brute_force_latest(rows)


def test_multi_version_ids_and_repeated_lines(spark):
    recs = spark.createDataFrame(
        [(1, 5, "a", 1), (2, 5, "a", 1), (3, 5, "b", 1), (4, 6, "c", 2), (5, 6, "c", 2)], "line_id long, id int, name string, t int"
    )
    got = [tuple(r) for r in dedup.multi_version_ids(recs, "id", ["name", "t"]).collect()]
    assert got == [(5, 2, 3, 1, 3)]
    lines = spark.createDataFrame(
        [(1, "f1", "x"), (2, "f1", "x"), (3, "f2", "x"), (4, "f2", "x\r"), (5, "f2", "y")], "line_id long, file string, line string"
    )
    rep = Counter((r["line"], r["copies"], r["files"], r["first_line_id"]) for r in dedup.repeated_lines(lines).collect())
    assert rep == Counter({("x", 3, 2, 1): 1})


def test_export_jobs_write_quarantines_beside_records(spark, workdir):
    rows = [
        (1, T0, {"id": "10", "creation_date": "2026-03-04 00:00:00 UTC", "post_id": "5", "vote_type_id": "2"}),
        (1, T0, {"id": "11", "creation_date": "2026-03-04", "post_id": "5", "vote_type_id": "2"}),
        (2, T0, {"Id": "12", "post_id": "5"}),
    ]
    folder = f"{workdir}/data"
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/vote_rows.parquet")
    exported = votes.vote_conform_job(spark, folder, f"{workdir}/out")
    assert sorted(r["id"] for r in exported.collect()) == ["10", "11"]
    assert spark.read.parquet(f"{workdir}/out/quarantine").count() == 1
    assert spark.read.parquet(f"{workdir}/out/records").columns == ["id", "creation_date", "post_id", "vote_type_id"]
    checks = {(r["id"], r["problem"]) for r in spark.read.parquet(f"{workdir}/out/checks").collect()}
    assert checks == {("11", "bad_creation_date"), (None, "missing_id")}
    typed = votes.typed_vote_export_job(spark, folder, f"{workdir}/typed")
    assert [(r["id"], r["post_id"]) for r in typed.collect()] == [(10, 5)]
    assert spark.read.parquet(f"{workdir}/typed/votes/kind=quarantine").count() == 2


def test_an_empty_export_gives_empty_outputs(spark, workdir):
    folder = f"{workdir}/data"
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{folder}/vote_rows.parquet")
    assert votes.vote_conform_job(spark, folder, f"{workdir}/out").count() == 0
    assert votes.typed_vote_export_job(spark, folder, f"{workdir}/typed").count() == 0


def test_only_exact_values_convert(spark):
    from recordflow.operators.conform import convert_text

    cases = {
        "decimal(10,0)": {"1": "1", "1.0": "1", "1.25": None, " 1": None, "x": None},
        "decimal(4,2)": {"12.5": "12.50", "123.4": None, "1.234": None},
        "double": {"2.5": "2.5", "-1e3": "-1000.0", " 2.5 ": None, "NaN": None},
        "boolean": {"true": "true", "false": "false", "yes": None, "1": None},
        "date": {"2026-01-02": "2026-01-02", "2026-01-02T99": None, "2026-02-30": None, "2026": None},
    }
    for kind, values in cases.items():
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = df.select("v", convert_text(df["v"], kind).cast("string").alias("c")).collect()
        assert {r["v"]: r["c"] for r in got} == values, kind
    with pytest.raises(ValueError):
        convert_text(df["v"], "binary")


def test_post_vote_totals_count_current_votes(spark, workdir):
    def vote(vote_id, post, kind, day="2026-03-04 00:00:00 UTC"):
        return {"id": vote_id, "creation_date": day, "post_id": post, "vote_type_id": kind}

    rows = [(1, T0, vote("1", "5", "2")), (1, T0, vote("1", "5", "2")), (1, T0, vote("2", "05", "2", "n/a")), (1, T0, vote("3", "5", "2"))]
    rows += [(2, T0, vote("3", "6", "2")), (1, T0, vote("4", "5", "2")), (2, T0, vote("4", "5", " 2"))]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{workdir}/vote_rows.parquet")
    got = votes.post_vote_totals_job(spark, workdir, f"{workdir}/out").collect()
    assert sorted((r["post_id"], r["vote_type_id"], r["votes"]) for r in got) == [(5, 2, 2), (6, 2, 1)]
    assert all(r["first_vote"] == r["last_vote"] and r["first_vote"] is not None for r in got)
    left = spark.read.parquet(f"{workdir}/out/quarantine").collect()
    assert [(r["id"], r["problem"]) for r in left] == [("4", "bad_vote_type_id")]
