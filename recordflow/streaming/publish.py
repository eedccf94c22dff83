"""Exactly-once publication of micro-batch results.

A streaming query's checkpoint records which input each batch id covered; on
restart Spark re-runs an unfinished batch with the same id and the same input.
Each batch's output therefore goes to a folder named by its batch id.  A marker
file is written there last.  A replay skips a batch that has the marker and
writes one without it anew, so a batch that was cut off midway, even on a store
that copies instead of renaming, is never taken as complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import session_settings
from recordflow.sinks.files import HadoopFiles

BATCH_COLUMN = "batch"
MARKER = "_SUCCESS"


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def is_published(files: HadoopFiles, folder: str) -> bool:
    return files.exists(f"{folder}/{MARKER}")


def publish_batch(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Publish ``df`` as batch ``batch_id`` of ``table_dir``; False if it was already published."""
    target = batch_folder(table_dir, batch_id)
    if is_published(HadoopFiles(df.sparkSession), target):
        return False
    _write_marked(df, target)
    return True


def _write_marked(df: DataFrame, target: str) -> None:
    """Replace the folder's content; Spark moves the files in when all are written."""
    df.write.mode("overwrite").parquet(target)
    files = HadoopFiles(df.sparkSession)
    if not is_published(files, target):  # where Spark is set to write no marker of its own
        files.create(f"{target}/{MARKER}")


def publish_batch_parts(df: DataFrame, kind_col: str, targets: dict[str, str], batch_id: int) -> None:
    """Publish the rows of ``df`` to several tables in one pass, split by ``kind_col``.

    Row ``r`` goes to ``targets[r[kind_col]]`` as batch ``batch_id``.  The
    batch is computed and written once (partitioned by kind); each kind's
    folder is then renamed into its table.  Tables that already hold the batch
    are left alone, so a replay after a stop between two renames completes
    the missing ones.  A kind without rows is published as an empty batch.
    """
    files = HadoopFiles(df.sparkSession)
    missing = {k: t for k, t in targets.items() if not is_published(files, batch_folder(t, batch_id))}
    if not missing:
        return
    first = next(iter(missing.values())).rstrip("/")
    staging = f"{first}/._staging-{batch_id:012d}-{uuid.uuid4().hex}"
    rows = T.StructType([f for f in df.schema.fields if f.name != kind_col])
    # A task keeps one file open for each kind; otherwise Spark sorts all rows by kind.
    open_files = {"spark.sql.maxConcurrentOutputFileWriters": str(len(missing))}
    try:
        with session_settings(df.sparkSession, open_files):
            df.where(F.col(kind_col).isin(list(missing))).write.mode("errorifexists").partitionBy(kind_col).parquet(staging)
        for kind, table_dir in missing.items():
            src = f"{staging}/{kind_col}={kind}"
            files.mkdirs(src)
            target = batch_folder(table_dir, batch_id)
            if files.exists(target):  # cut off by an earlier stop
                _write_marked(df.sparkSession.read.schema(rows).parquet(src), target)
                continue
            files.mkdirs(table_dir)
            files.rename(src, target)
            files.create(f"{target}/{MARKER}")
    finally:
        if files.exists(staging):
            files.remove_own(staging)


def read_batch(spark: SparkSession, table_dir: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The published rows of one batch, in ``schema``."""
    return spark.read.schema(schema).parquet(batch_folder(table_dir, batch_id))


def read_published(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All published batches of ``table_dir`` with their ``batch`` id column.

    An empty or missing table reads as no rows of ``schema``.  A batch without its marker
    is still being written, or was cut off, and is left out.
    """
    files = HadoopFiles(spark)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    written = files.list_files(table_dir) if files.exists(table_dir) else []
    if not written:
        return spark.createDataFrame([], full)
    batches = {file.rsplit(f"/{BATCH_COLUMN}=", 1)[1].split("/")[0] for file in written if f"/{BATCH_COLUMN}=" in file}
    unfinished = [int(b) for b in batches if not is_published(files, batch_folder(table_dir, int(b)))]
    rows = spark.read.schema(full).parquet(table_dir)
    return rows.where(~F.col(BATCH_COLUMN).isin(unfinished)) if unfinished else rows
