"""The raw input tables, stored as parquet in one data folder.

A data folder holds ``product_lines.parquet`` (lines of delivered product
files), ``type_lines.parquet`` (lines of the product-type reference files)
and ``vote_rows.parquet`` (loose vote records from a warehouse export).
Readers select only the columns a job needs so that Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_LINES = "product_lines"
TYPE_LINES = "type_lines"
VOTE_ROWS = "vote_rows"

PRODUCT_LINE_COLUMNS = ("line_id", "file", "line_no", "arrived_at", "line")
TYPE_LINE_COLUMNS = ("line_id", "file", "line_no", "line")
VOTE_ROW_COLUMNS = ("export_id", "exported_at", "record")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table, in the splits that the scan gives."""
    return spark.read.parquet(table_path(data_dir, name))


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered product files: line_id, file, line_no, arrived_at, line."""
    return read_table(spark, data_dir, PRODUCT_LINES).select(*PRODUCT_LINE_COLUMNS)


def type_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the product-type reference files: line_id, file, line_no, line."""
    return read_table(spark, data_dir, TYPE_LINES).select(*TYPE_LINE_COLUMNS)


def vote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose vote records: export_id, exported_at, record (map of text to text)."""
    return read_table(spark, data_dir, VOTE_ROWS).select(*VOTE_ROW_COLUMNS)
