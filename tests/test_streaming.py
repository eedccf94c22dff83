"""Streaming jobs: results after restarts equal the batch jobs over the same input."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from recordflow.plans import catalog, ingest, price_screen, votes
from recordflow.streaming import jobs
from recordflow.streaming.publish import publish_batch, publish_batch_parts, read_published
from recordflow.streaming.sources import PRODUCT_LINE_SCHEMA, VOTE_ROW_SCHEMA, vote_row_stream

HEADER = "ProductId, ProductName, ProductTypeId, Price"
# Three small product deliveries with repeats, a re-sent line and bad lines.
DELIVERIES = [
    [HEADER, "1, chair, 1, 100", "2, table, 1, 200", "", "3, lamp, 9, 50"],
    [HEADER, "4, sofa, 2, 900\r", "5, bad", "1, chair, 1, 100", HEADER + " again"],
    [HEADER, "6, desk, 1, 400", "7, rug, 3, 10.5", "8, bin, 2, 20"],
]
TYPES = ["ProductTypeId, ProductType", "1, furniture", "2, sofas", "2, couches", "4, unused", "x, bad"]


def product_rows():
    rows, line_id = [], 1
    for d, lines in enumerate(DELIVERIES):
        arrived = dt.datetime(2026, 1, 1 + d)
        for n, line in enumerate(lines, start=1):
            rows.append((line_id, f"landing/batch-{d}.csv", n, arrived, line))
            line_id += 1
    return rows


def land(spark, landing, rows, schema, key_index, time_index, keys):
    """Write the rows of each listed key as one parquet file, dated by its time."""
    for key in keys:
        part = [r for r in rows if r[key_index] == key]
        path = os.path.join(landing, f"{key}".replace("/", "_"))
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(path + ".tmp")
        produced = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".tmp", produced), path + ".parquet")
        stamp = part[0][time_index].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path + ".parquet", (stamp, stamp))


def data_folder(spark, root, product, vote=None):
    spark.createDataFrame(product, PRODUCT_LINE_SCHEMA).write.parquet(f"{root}/product_lines.parquet")
    spark.createDataFrame([(i + 1, "t.csv", i + 1, line) for i, line in enumerate(TYPES)],
                          "line_id long, file string, line_no int, line string").write.parquet(f"{root}/type_lines.parquet")
    if vote is not None:
        spark.createDataFrame(vote, VOTE_ROW_SCHEMA).write.parquet(f"{root}/vote_rows.parquet")
    return root


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_catalog_incremental_survives_restart(spark, workdir):
    rows = product_rows()
    files = sorted({r[1] for r in rows})
    landing, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    full = data_folder(spark, os.path.join(workdir, "all"), rows)
    types = ingest.valid_types(spark, full)

    land(spark, landing, rows, PRODUCT_LINE_SCHEMA, 1, 3, files[:1])
    jobs.run_catalog_incremental(spark, landing, types, out, ckpt)
    first = data_folder(spark, os.path.join(workdir, "first"), [r for r in rows if r[1] == files[0]])
    cols = list(jobs.CATALOG_ROW_SCHEMA.fieldNames())
    assert bag(jobs.catalog_incremental_rows(spark, out), cols) == bag(catalog.catalog_join_job(spark, first), cols)

    land(spark, landing, rows, PRODUCT_LINE_SCHEMA, 1, 3, files[1:])
    jobs.run_catalog_incremental(spark, landing, types, out, ckpt, files_per_trigger=1)
    jobs.run_catalog_incremental(spark, landing, types, out, ckpt)  # nothing new: no change
    expected = bag(catalog.catalog_join_job(spark, full), cols)
    assert bag(jobs.catalog_incremental_rows(spark, out), cols) == expected
    reports = sorted(os.listdir(os.path.join(out, "report")))
    assert len([r for r in reports if r.endswith(".csv")]) == 3
    for name in reports:
        if name.endswith(".csv"):
            with open(os.path.join(out, "report", name), encoding="utf-8") as f:
                assert f.readline() == catalog.CATALOG_HEADER + "\n"
    quarantined = read_published(spark, os.path.join(out, "quarantine"), ingest.product_line_quarantine(spark, full).schema)
    assert quarantined.count() == ingest.product_line_quarantine(spark, full).count()


def vote_rows():
    t = dt.datetime(2026, 2, 1)
    rec = lambda i, **kw: {"id": str(i), "creation_date": "2026-01-05 00:00:00 UTC", "post_id": "7", "vote_type_id": "2", **kw}
    batch1 = [(1, t, rec(1)), (1, t, rec(2)), (1, t, {"Id": "3"})]
    batch2 = [(2, t + dt.timedelta(days=1), rec(1, vote_type_id="3")), (2, t + dt.timedelta(days=1), rec(4))]
    batch3 = batch1[:2]  # a batch delivered twice, later
    batch3 = [(3, t + dt.timedelta(days=90), r[2]) for r in batch3]  # and late by months
    return batch1 + batch2 + batch3


def test_vote_streams_survive_restart(spark, workdir):
    rows = vote_rows()
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    full = data_folder(spark, os.path.join(workdir, "all"), product_rows(), rows)
    for leg in ([1], [2, 3]):
        land(spark, landing, rows, VOTE_ROW_SCHEMA, 0, 1, leg)
        jobs.run_vote_conform_stream(spark, landing, f"{workdir}/vc", f"{workdir}/vc-ckpt")
        jobs.run_vote_dedup_stream(spark, landing, f"{workdir}/vd-ckpt")
    cols = list(jobs.VOTE_EXPORT_SCHEMA.fieldNames())
    assert bag(jobs.vote_conform_rows(spark, f"{workdir}/vc"), cols) == bag(votes.vote_conform_job(spark, full), cols)
    cols = list(jobs.VOTE_CURRENT_SCHEMA.fieldNames())
    current = jobs.vote_dedup_current(spark, f"{workdir}/vd-ckpt")
    assert bag(current, cols) == bag(votes.vote_dedup(spark, full), cols)
    assert {r["id"]: r["copies"] for r in current.collect()} == {"1": 3, "2": 2, "4": 1}


def test_publish_is_idempotent_per_batch(spark, workdir):
    df = spark.range(3).select(F.col("id").alias("x"))
    assert publish_batch(df, f"{workdir}/t", 5) is True
    assert publish_batch(df, f"{workdir}/t", 5) is False
    assert read_published(spark, f"{workdir}/t", df.schema).count() == 3


def test_batch_parts_are_written_without_a_sort(spark, workdir):
    """Rows of a batch go straight to the file of their kind, however the kinds alternate."""
    rows = spark.range(0, 100, 1, 2).select("id", F.when(F.col("id") % 3 == 0, "third").otherwise("other").alias("kind"))
    executions = spark._jsparkSession.sharedState().statusStore().executionsList
    publish_batch_parts(rows, "kind", {"third": f"{workdir}/third", "other": f"{workdir}/other"}, 0)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = executions().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    ids = spark.range(0).schema
    assert {r["id"] for r in read_published(spark, f"{workdir}/third", ids).collect()} == set(range(0, 100, 3))
    assert read_published(spark, f"{workdir}/other", ids).count() == 66
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_unfinished_batches_are_not_read(spark, workdir):
    df = spark.range(3).coalesce(1)
    publish_batch(df, f"{workdir}/t", 5)
    publish_batch(df, f"{workdir}/t", 6)
    os.remove(f"{workdir}/t/batch=000000000006/_SUCCESS")
    assert {r["batch"] for r in read_published(spark, f"{workdir}/t", df.schema).collect()} == {5}


def test_replay_completes_a_half_published_batch(spark, workdir):
    """A stop after the rows of a batch were published but before its quarantine was:
    the replay of the batch publishes the missing part and leaves the rest alone."""
    rows = product_rows()
    files = sorted({r[1] for r in rows})
    landing, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    full = data_folder(spark, os.path.join(workdir, "all"), rows)
    land(spark, landing, rows, PRODUCT_LINE_SCHEMA, 1, 3, files)
    types = ingest.valid_types(spark, full)
    jobs.run_catalog_incremental(spark, landing, types, out, ckpt)
    # Simulate the stop: forget the last batch's commit and its quarantine part.
    import shutil

    last = max((n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    quarantine_parts = sorted(d for d in os.listdir(os.path.join(out, "quarantine")) if d.startswith("batch="))
    shutil.rmtree(os.path.join(out, "quarantine", quarantine_parts[-1]))
    jobs.run_catalog_incremental(spark, landing, types, out, ckpt)
    cols = list(jobs.CATALOG_ROW_SCHEMA.fieldNames())
    assert bag(jobs.catalog_incremental_rows(spark, out), cols) == bag(catalog.catalog_join_job(spark, full), cols)
    schema = ingest.product_line_quarantine(spark, full).schema
    assert read_published(spark, os.path.join(out, "quarantine"), schema).count() == ingest.product_line_quarantine(
        spark, full).count()


def test_price_screen_stream_without_any_valid_price(spark, workdir):
    rows = [(1, "landing/only-bad.csv", 1, dt.datetime(2026, 1, 1), HEADER),
            (2, "landing/only-bad.csv", 2, dt.datetime(2026, 1, 1), "1, chair, 1"),
            (3, "landing/only-bad.csv", 3, dt.datetime(2026, 1, 1), "2, desk, 1, ２")]
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    land(spark, landing, rows, PRODUCT_LINE_SCHEMA, 1, 3, ["landing/only-bad.csv"])
    jobs.run_price_screen_stream(spark, landing, f"{workdir}/ps", f"{workdir}/ps-ckpt")
    assert jobs.price_screen_current(spark, f"{workdir}/ps").count() == 0
    assert read_published(spark, f"{workdir}/ps/quarantine", ingest.product_line_quarantine(spark, data_folder(
        spark, f"{workdir}/d", rows)).schema).count() == 2


def test_price_screen_takes_many_files_at_once_and_is_known_after_each(spark, workdir):
    rows = product_rows()
    files = sorted({r[1] for r in rows})
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    land(spark, landing, rows, PRODUCT_LINE_SCHEMA, 1, 3, files)
    jobs.run_price_screen_stream(spark, landing, f"{workdir}/ps", f"{workdir}/ps-ckpt")
    assert len([d for d in os.listdir(f"{workdir}/ps/priced") if d.startswith("batch=")]) == 1
    cols = ["line_id", "price", "report"]
    for n in range(1, len(files) + 1):
        received = [r for r in rows if r[1] in files[:n]]
        so_far = data_folder(spark, os.path.join(workdir, f"first-{n}"), received)
        current = jobs.price_screen_current(spark, f"{workdir}/ps", arrived_by=received[-1][3])
        assert bag(current, cols) == bag(price_screen.price_screen_job(spark, so_far), cols)


def test_type_summary_stream_equals_batch(spark, workdir):
    rows = product_rows()
    files = sorted({r[1] for r in rows})
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    full = data_folder(spark, os.path.join(workdir, "all"), rows)
    for leg in (files[:1], files[1:]):
        land(spark, landing, rows, PRODUCT_LINE_SCHEMA, 1, 3, leg)
        jobs.run_type_summary_stream(spark, landing, f"{workdir}/ts", f"{workdir}/ts-ckpt")
    cols = ["type_id", "product_rows", "min_price", "max_price", "mean_price", "type_lines"]
    got = jobs.type_summary_current(spark, f"{workdir}/ts", ingest.valid_types(spark, full))
    assert bag(got, cols) == bag(catalog.catalog_type_summary(spark, full), cols)


def test_backlogs_are_looked_up_in_few_tasks_and_state_rows_are_not_counted(spark, workdir):
    rows = vote_rows()
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    land(spark, landing, rows, VOTE_ROW_SCHEMA, 0, 1, [1, 2, 3])
    lookup = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    earlier, during = spark.conf.get(lookup), []
    jobs._run(vote_row_stream(spark, landing, 10), lambda batch, i: during.append(spark.conf.get(lookup)),
              f"{workdir}/ckpt", True, "lookup")
    assert during == ["64"] and spark.conf.get(lookup) == earlier
    query = jobs.run_vote_dedup_stream(spark, landing, f"{workdir}/vd-ckpt")
    assert [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["numInputRows"]] == [0]
