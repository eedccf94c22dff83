"""Incremental jobs over delivered product files and vote export batches.

Each job reads a landing folder as a stream and processes every micro-batch
with ordinary batch operators (``foreachBatch``), publishing the batch's
results under its batch id (:mod:`recordflow.streaming.publish`).  Progress
lives in the ``checkpoint`` folder, so a stopped job restarts where it left
off without losing or repeating input rows.

Results that depend on *all* input so far (the price screen against the
running mean, per-key counts, the current record per vote id) are read by a
companion ``*_current`` function: from the published batches, whose parts are
small and merge with one grouped aggregate, or from the stream's state.

``trigger_once=True`` processes what has landed and stops; otherwise the job
keeps running and the caller stops it.  ``files_per_trigger`` bounds a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators import conform, dedup, joins, records
from recordflow.plans import catalog, price_screen
from recordflow.session import session_settings
from recordflow.sinks.files import HadoopFiles
from recordflow.sinks.text import write_report
from recordflow.streaming.publish import (
    publish_batch,
    publish_batch_parts,
    read_batch,
    read_published,
)
from recordflow.streaming.sources import product_line_stream, vote_row_stream

# Files a batch takes at most.  Many small files share the fixed cost of a batch.
FILES_PER_BATCH = 10_000

# A backlog's files are looked up by this many tasks; Spark's default is a task for each file.
LOOKUP_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

# State on the executors' disks.  Its rows are not counted, which would look up every key once more.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

CATALOG_ROW_SCHEMA = catalog.CATALOG_SCHEMA
SCREEN_ROW_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("report", T.StringType()),
    ]
)
KEY_COUNT_SCHEMA = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("rows", T.LongType())])
VOTE_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("vote_type_id", T.StringType()),
    ]
)
VOTE_CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("vote_type_id", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("copies", T.LongType()),
    ]
)


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool, name: str,
         output_mode: str = "append", settings: dict[str, str] | None = None) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    spark = stream.sparkSession
    with session_settings(spark, settings or {}):
        query = writer.start()
    if trigger_once:
        with session_settings(spark, LOOKUP_SETTINGS):
            query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# Catalog join ---------------------------------------------------------------


def run_catalog_incremental(
    spark: SparkSession,
    landing_dir: str,
    types: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Join each batch of delivered product lines to the product types and publish it.

    ``types`` are the valid parsed type rows (line_id, ProductTypeId,
    ProductType).  They are read once: the first run writes them to
    ``types/`` and every batch, including batches replayed after a restart,
    joins against that snapshot.  The snapshot is measured once and broadcast
    to every batch when small.  Per batch: catalog rows to ``rows/``,
    unparsable lines to ``quarantine/``, and a report file
    ``report/products-<batch>.csv`` that begins with the report header.
    """
    out_dir = out_dir.rstrip("/")
    snapshot = f"{out_dir}/types"
    if not HadoopFiles(spark).exists(f"{snapshot}/_SUCCESS"):
        catalog.type_side(types).write.mode("overwrite").parquet(snapshot)
    type_rows = spark.read.parquet(snapshot)
    small = joins.fits_broadcast(type_rows, joins.DEFAULT_BROADCAST_LIMIT_BYTES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = records.header_filter(batch, records.PRODUCT_HEADER)
        routed = catalog.route_catalog(type_rows, kept, "right", broadcast=small)
        targets = {catalog.ROWS: f"{out_dir}/rows", catalog.QUARANTINE: f"{out_dir}/quarantine"}
        publish_batch_parts(routed, "kind", targets, batch_id)
        published = read_batch(batch.sparkSession, f"{out_dir}/rows", batch_id, CATALOG_ROW_SCHEMA)
        write_report(
            published.select("text"),
            f"{out_dir}/report/products-{batch_id:012d}.csv",
            catalog.CATALOG_HEADER,
        )

    stream = product_line_stream(spark, landing_dir, files_per_trigger)
    return _run(stream, handle, checkpoint, trigger_once, "catalog_incremental")


def catalog_incremental_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All catalog rows published so far."""
    return read_published(spark, f"{out_dir.rstrip('/')}/rows", CATALOG_ROW_SCHEMA).drop("batch")


# Price screen ---------------------------------------------------------------


def run_price_screen_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish each batch's priced lines with their time of arrival.

    Lines without a valid price go to ``quarantine/``.  The screen itself, after the
    last file or any earlier one, is read with :func:`price_screen_current`.
    """
    out_dir = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = records.header_filter(batch, records.PRODUCT_HEADER)
        routed = price_screen.route_prices(kept, keep=("arrived_at",))
        targets = {price_screen.PRICED: f"{out_dir}/priced", price_screen.QUARANTINE: f"{out_dir}/quarantine"}
        publish_batch_parts(routed, "kind", targets, batch_id)

    stream = product_line_stream(spark, landing_dir, files_per_trigger)
    return _run(stream, handle, checkpoint, trigger_once, "price_screen")


def price_screen_current(spark: SparkSession, out_dir: str, arrived_by: dt.datetime | None = None) -> DataFrame:
    """Lines received so far priced at or above the mean of all valid prices received so far.

    With ``arrived_by``, the screen as it was after the files that had arrived by then, also
    when one batch took them together with later ones.
    """
    out_dir = out_dir.rstrip("/")
    schema = T.StructType([*SCREEN_ROW_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType())])
    priced = read_published(spark, f"{out_dir}/priced", schema)
    if arrived_by is not None:
        priced = priced.where(F.col("arrived_at") <= F.lit(arrived_by))
    return price_screen.screen(priced.select(*SCREEN_ROW_SCHEMA.fieldNames()))


# Per-key counts -------------------------------------------------------------


def run_cogroup_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    key_index: int = 2,
    trigger_once: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish, per batch of product lines, the number of keyed lines per key.

    Counts only grow and add across batches, so each batch publishes its own
    per-key counts (one row per key present, aggregated on the map side).
    """
    out_dir = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = records.header_filter(batch, records.PRODUCT_HEADER)
        keyed = records.key_by_field(kept, key_index, 4).where(F.col("problem").isNull())
        counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
        publish_batch(counts, f"{out_dir}/counts", batch_id)

    stream = product_line_stream(spark, landing_dir, files_per_trigger)
    return _run(stream, handle, checkpoint, trigger_once, "cogroup_counts")


def cogroup_counts_current(spark: SparkSession, out_dir: str, type_keys: DataFrame) -> DataFrame:
    """Per key seen in either input: product lines so far and type lines (a fixed table).

    ``type_keys`` has one row per keyed type line, with column ``key``.
    """
    counts = read_published(spark, f"{out_dir.rstrip('/')}/counts", KEY_COUNT_SCHEMA)
    products = counts.groupBy("key").agg(F.sum("rows").cast("long").alias("product_count"))
    types = type_keys.groupBy("key").agg(F.count(F.lit(1)).alias("type_count"))
    both = products.join(types, "key", "full")
    return both.select(
        "key",
        F.coalesce("product_count", F.lit(0)).alias("product_count"),
        F.coalesce("type_count", F.lit(0)).alias("type_count"),
    )


# Vote export ----------------------------------------------------------------


def run_vote_conform_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    schema: tuple[conform.TargetField, ...] = conform.VOTE_SCHEMA,
    trigger_once: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Conform each export batch: records to ``records/``, missing required fields to ``quarantine/``.

    No watermark is set: a record is kept however late it arrives.
    """
    out_dir = out_dir.rstrip("/")
    names = [f.name for f in schema]

    def handle(batch: DataFrame, batch_id: int) -> None:
        conformed = conform.conform(batch, schema)
        routed = conformed.withColumn(
            "_kind", F.when(F.col("problem").isNull(), F.lit("records")).otherwise(F.lit("quarantine"))
        )
        targets = {"records": f"{out_dir}/records", "quarantine": f"{out_dir}/quarantine"}
        publish_batch_parts(routed, "_kind", targets, batch_id)

    stream = vote_row_stream(spark, landing_dir, files_per_trigger)
    return _run(stream, handle, checkpoint, trigger_once, "vote_conform")


def vote_conform_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_published(spark, f"{out_dir.rstrip('/')}/records", VOTE_EXPORT_SCHEMA).drop("batch")


def run_vote_dedup_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the current record per vote id in the streaming state store.

    The state is the current table: per id the best record so far (latest export,
    then larger batch, then smallest values) and the number of copies, updated in
    place as batches arrive and read with :func:`vote_dedup_current`.  It is saved
    in the checkpoint, so a restart neither loses nor recounts rows.  RocksDB holds
    it on the executors' disks, since it has one entry per vote id; no watermark is
    set, so late rows are never dropped.
    """
    conformed = conform.conform(vote_row_stream(spark, landing_dir, files_per_trigger)).where(F.col("id").isNotNull())
    current = dedup.latest_per_key(
        conformed,
        "id",
        newest_first=["exported_at", "export_id"],
        then_smallest=["creation_date", "post_id", "vote_type_id"],
        keep=["creation_date", "post_id", "vote_type_id", "exported_at"],
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("noop").mode("overwrite").save()  # computing the batch updates the state

    return _run(current, handle, checkpoint, trigger_once, "vote_dedup", output_mode="update", settings=STATE_SETTINGS)


def vote_dedup_current(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current record per vote id as of the last finished batch, read from the stream's state."""
    commits = f"{checkpoint.rstrip('/')}/commits"
    files = HadoopFiles(spark)
    if not files.exists(commits) or not files.list_files(commits):
        return spark.createDataFrame([], VOTE_CURRENT_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint)
    record = ("creation_date", "post_id", "vote_type_id", "exported_at")
    return state.select("key.id", *[F.col(f"value.min.{c}") for c in record], F.col("value.count").alias("copies"))


# Per-type summary -----------------------------------------------------------

TYPE_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("min_price", T.IntegerType()),
        T.StructField("max_price", T.IntegerType()),
        T.StructField("price_sum", T.LongType()),
    ]
)


def run_type_summary_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
    files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish, per batch of product lines, per-type partial statistics of valid products.

    Counts, minimum, maximum and price sums merge across batches, so each
    batch publishes one row per type id it saw; :func:`type_summary_current`
    merges them.
    """
    out_dir = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = records.header_filter(batch, records.PRODUCT_HEADER)
        valid = records.valid(records.parse_products(kept))
        partial = valid.groupBy(F.col("ProductTypeId").alias("type_id")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("Price").alias("min_price"),
            F.max("Price").alias("max_price"),
            F.sum("Price").cast("long").alias("price_sum"),
        )
        publish_batch(partial, f"{out_dir}/partials", batch_id)

    stream = product_line_stream(spark, landing_dir, files_per_trigger)
    return _run(stream, handle, checkpoint, trigger_once, "type_summary")


def type_summary_current(spark: SparkSession, out_dir: str, types: DataFrame) -> DataFrame:
    """The per-type summary over everything received so far, with the type lines
    (a fixed table of valid parsed type rows) defining each id."""
    partials = read_published(spark, f"{out_dir.rstrip('/')}/partials", TYPE_PARTIAL_SCHEMA)
    prices = partials.groupBy("type_id").agg(
        F.sum("rows").cast("long").alias("product_rows"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum("price_sum") / F.sum("rows")).alias("mean_price"),
    )
    defined = catalog.type_side(types).groupBy("type_id").agg(F.count(F.lit(1)).alias("type_lines"))
    both = prices.join(defined, "type_id", "full")
    return both.select(
        "type_id",
        F.coalesce("product_rows", F.lit(0)).alias("product_rows"),
        "min_price",
        "max_price",
        "mean_price",
        F.coalesce("type_lines", F.lit(0)).alias("type_lines"),
    )
