"""Session settings and the shared work folder.

Jobs that publish files need a folder that every executor can reach.  On a
cluster that is the folder named by ``spark.checkpoint.dir`` (HDFS, an object
store, a shared mount); it is read from the session and never invented.  Only
a local-mode session (tests, a laptop) may fall back to a fresh temporary
folder, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings for running the jobs: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions;
# ANSI mode makes invalid casts fail loudly instead of producing nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "recordflow") -> SparkSession:
    """A local-mode session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block; a streaming query keeps those that it starts with."""
    earlier = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh temporary folder, which is
    recorded in the session so later calls reuse it.  A cluster session
    without one is an error: a machine-local folder is not reachable by the
    executors.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder (not yet created)."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
