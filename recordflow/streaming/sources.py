"""Streams of delivered batches.

Delivered product files and vote export batches land as parquet files in a
landing folder, one file per delivery, holding the rows of that delivery.
Spark's file stream source picks up new files in order of modification time
(the arrival order) and records which files it has read in the query's
checkpoint, so a restarted query resumes after the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

VOTE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("record", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Files stay eligible however old their modification time is: deliveries are
# ordered by arrival time, and a late-arriving old file must not be skipped.
NO_AGE_LIMIT = "36500d"


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int = 1
) -> DataFrame:
    """A stream of the parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NO_AGE_LIMIT)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def product_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Delivered product files as a stream of their lines."""
    return landing_stream(spark, landing_dir, PRODUCT_LINE_SCHEMA, files_per_trigger)


def vote_row_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Vote export batches as a stream of their records."""
    return landing_stream(spark, landing_dir, VOTE_ROW_SCHEMA, files_per_trigger)
