"""Loose vote records from a warehouse export: conforming, checking, deduplicating.

Each record is a map of field name to text.  Conforming copies values by exact
field name into a fixed schema; checks and the typed schema convert strictly;
deduplication keeps the current record per vote id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import parse_unsigned
from recordflow.functions.time import parse_export_timestamp
from recordflow.operators import conform as cf
from recordflow.operators import dedup, sketches
from recordflow.session import new_work_folder
from recordflow.sources import tables

VOTE_FIELDS = [f.name for f in cf.VOTE_SCHEMA]


def record_conform(spark: SparkSession, data_dir: str,
                   schema: tuple[cf.TargetField, ...] = cf.VOTE_SCHEMA) -> DataFrame:
    """Every vote record in ``schema``, values copied by exact name, with a problem."""
    return cf.conform(tables.vote_rows(spark, data_dir), schema)


def record_conform_strict(spark: SparkSession, data_dir: str,
                          schema: tuple[cf.TargetField, ...] = cf.VOTE_SCHEMA) -> DataFrame:
    """As :func:`record_conform`, failing the job when a required field is missing."""
    return cf.fail_on_missing(record_conform(spark, data_dir, schema), "votes")


def vote_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """creation_date parsed as a UTC instant, only in the export's own format."""
    return cf.timestamp_check(record_conform(spark, data_dir))


def vote_typed_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote records in the typed schema (bigint ids, int type, timestamp); null fields on a problem."""
    return cf.conform(tables.vote_rows(spark, data_dir), cf.TYPED_VOTE_SCHEMA, null_when_problem=True)


def vote_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote records failing an export check, with the first failing check."""
    return cf.vote_quarantine(record_conform(spark, data_dir))


def vote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record per vote id: latest export, then larger batch, then smallest values."""
    records = record_conform(spark, data_dir).where(F.col("id").isNotNull())
    return dedup.latest_per_key(
        records,
        "id",
        newest_first=["exported_at", "export_id"],
        then_smallest=["creation_date", "post_id", "vote_type_id"],
        keep=["creation_date", "post_id", "vote_type_id", "exported_at"],
    ).select("id", "creation_date", "post_id", "vote_type_id", "exported_at", "copies")


def vote_conform_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     schema: tuple[cf.TargetField, ...] = cf.VOTE_SCHEMA) -> DataFrame:
    """Export vote records in ``schema`` to ``records/``, which holds the schema's columns only.

    Records missing a required field go to ``quarantine/`` with the reason.  With
    the default schema, ``checks/`` lists the exported and quarantined records that fail
    an export check (id, creation date format, digit-only post and type ids), with
    the first failing one.  A rerun replaces the folders whole.  Returns the exported
    rows with their export batch and time.
    """
    if out_dir is None:
        out_dir = new_work_folder(spark, "votes")
    out_dir = out_dir.rstrip("/")
    names = [f.name for f in schema]
    conformed = record_conform(spark, data_dir, schema)
    checked = schema == cf.VOTE_SCHEMA
    check = cf.vote_checks(conformed) if checked else F.lit(None).cast("string")
    # One pass over the export; the outputs are cut from the table that it leaves.
    staged = new_work_folder(spark, "conformed-votes")
    routed = conformed.select("*", check.alias("check"))
    routed.write.parquet(staged)
    written = spark.read.schema(routed.schema).parquet(staged)
    good = written.where(F.col("problem").isNull())
    good.select(*names).write.mode("overwrite").parquet(f"{out_dir}/records")
    written.where(F.col("problem").isNotNull()).drop("check").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    if checked:
        failing = written.where(F.col("check").isNotNull())
        failing.select("export_id", "exported_at", "id", F.col("check").alias("problem")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/checks")
    return good.select("export_id", "exported_at", *names)


def typed_vote_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export votes in the typed schema to ``records/``; rows with a problem (missing id or
    a value that does not convert) go to ``quarantine/`` with their raw record.  Returns the
    exported rows.
    """
    if out_dir is None:
        out_dir = new_work_folder(spark, "typed-votes")
    out_dir = out_dir.rstrip("/")
    rows = tables.vote_rows(spark, data_dir)
    typed = cf.conform(rows, cf.TYPED_VOTE_SCHEMA, keep=("export_id", "exported_at", "record"), null_when_problem=True)
    good = F.col("problem").isNull()
    routed = typed.select(
        "export_id",
        "exported_at",
        *[f.name for f in cf.TYPED_VOTE_SCHEMA],
        F.when(~good, F.col("record")).alias("record"),
        "problem",
        F.when(good, F.lit("records")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    routed.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/votes")
    written = spark.read.schema(routed.schema).parquet(f"{out_dir}/votes")
    return written.where(F.col("kind") == "records").select(
        "export_id", "exported_at", *[f.name for f in cf.TYPED_VOTE_SCHEMA]
    )


def vote_export_lateness(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per creation month: votes, votes exported ``late_days`` or more days after creation,
    their share, and the largest lag in days.  Sizes lateness limits for the vote streams.

    Only records whose creation_date parses are counted.  One grouped aggregate
    with map-side partial sums; the month count is tiny.
    """
    conformed = record_conform(spark, data_dir).select("exported_at", "creation_date")
    ts = cf.timestamp_check(conformed, keep=("exported_at",)).where(F.col("creation_ts").isNotNull())
    lag_days = F.floor((F.unix_seconds("exported_at") - F.unix_seconds("creation_ts")) / 86400).cast("int")
    # The month comes from the validated text, so it does not depend on the session time zone.
    month = F.to_date(F.substring("creation_date", 1, 7), "yyyy-MM")
    per_month = ts.select(month.alias("creation_month"), lag_days.alias("lag"))
    return per_month.groupBy("creation_month").agg(
        F.count(F.lit(1)).alias("vote_rows"),
        F.count_if(F.col("lag") >= late_days).alias("late_rows"),
        (F.count_if(F.col("lag") >= late_days) / F.count(F.lit(1))).alias("late_share"),
        F.max("lag").alias("max_lag_days"),
    )


def vote_post_skew(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` post ids with the most vote records (ties to the smaller id, binary order),
    with their share of all records carrying a post id: the hot keys of any per-post job."""
    posts = record_conform(spark, data_dir).where(F.col("post_id").isNotNull())
    top = sketches.top_keys(posts, "post_id", k)
    return top.select("rank", F.col("key").alias("post_id"), F.col("rows").alias("votes"), "share")


def vote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote ids sent in two or more versions (creation_date, post_id, vote_type_id):
    ``id, versions, copies, first_exported_at, last_exported_at``.  Batches delivered
    twice repeat a version and do not count as corrections."""
    found = dedup.multi_version_ids(
        record_conform(spark, data_dir).where(F.col("id").isNotNull()),
        "id",
        ["creation_date", "post_id", "vote_type_id"],
        row_id="exported_at",
    )
    return found.select(
        "id",
        "versions",
        F.col("rows").alias("copies"),
        F.col("first_row_id").alias("first_exported_at"),
        F.col("last_row_id").alias("last_exported_at"),
    )


def post_vote_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current votes of each post by vote type, with the first and last creation time.

    Repeated batches and corrections are settled first: one current record per vote id
    counts.  Current records whose post or vote type is not a plain number go to
    ``quarantine/`` with the reason, and no earlier version takes their place.  A hot
    post is summed up in each task before the shuffle.
    """
    if out_dir is None:
        out_dir = new_work_folder(spark, "post-votes")
    out_dir = out_dir.rstrip("/")
    post, kind = parse_unsigned(F.col("post_id"), "bigint"), parse_unsigned(F.col("vote_type_id"), "int")
    problem = F.when(post.isNull(), "bad_post_id").when(kind.isNull(), "bad_vote_type_id")
    staged = new_work_folder(spark, "current-votes")
    vote_dedup(spark, data_dir).withColumn("problem", problem).write.parquet(staged)
    current = spark.read.parquet(staged)
    current.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    created = parse_export_timestamp(F.col("creation_date"))
    votes = current.where(F.col("problem").isNull()).select(
        post.alias("post_id"), kind.alias("vote_type_id"), created.alias("created")
    )
    totals = votes.groupBy("post_id", "vote_type_id").agg(
        F.count("*").alias("votes"), F.min("created").alias("first_vote"), F.max("created").alias("last_vote")
    )
    totals.write.mode("overwrite").parquet(f"{out_dir}/totals")
    return spark.read.parquet(f"{out_dir}/totals")
