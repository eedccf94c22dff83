"""Finding and resolving repeated records.

All three operators are grouped aggregates.  Repeats collapse in the map-side
partial aggregate, so a line or id delivered many times costs one partial row
per task, not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_lines(lines: DataFrame, line: str = "line", file: str = "file", line_id: str = "line_id") -> DataFrame:
    """Texts that occur two or more times: ``line, copies, files, first_line_id``.

    Two aggregates: per (text, file), then per text; both are partial on the
    map side, and the second counts files without a distinct-aggregate
    expansion.
    """
    per_file = lines.groupBy(F.col(line).alias("line"), F.col(file).alias("_file")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(line_id).alias("_first")
    )
    per_text = per_file.groupBy("line").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_line_id"),
    )
    return per_text.where(F.col("copies") >= 2)


def multi_version_ids(records: DataFrame, key: str, version_cols: list[str], row_id: str = "line_id") -> DataFrame:
    """Ids with two or more distinct versions (combinations of ``version_cols``).

    Columns: the key, ``versions``, ``rows`` (all rows of the id, repeats
    included), ``first_row_id`` and ``last_row_id``.
    """
    per_version = records.groupBy(key, *version_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(row_id).alias("_lo"), F.max(row_id).alias("_hi")
    )
    per_id = per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").cast("long").alias("rows"),
        F.min("_lo").alias("first_row_id"),
        F.max("_hi").alias("last_row_id"),
    )
    return per_id.where(F.col("versions") >= 2)


def latest_per_key(
    records: DataFrame,
    key: str,
    newest_first: list[str],
    then_smallest: list[str],
    keep: list[str],
) -> DataFrame:
    """One row per ``key``: the newest record, and ``copies`` (rows with that key).

    The newest record has the largest values of ``newest_first`` (numeric or
    timestamp columns, compared in order); remaining ties go to the smallest
    ``then_smallest`` values in binary order with nulls first.  The choice is a
    ``min`` over a struct whose leading fields are negated, which Spark
    aggregates partially on the map side: copies and superseded versions never
    travel whole to one task.
    """
    order_fields = []
    for c in newest_first:
        col = F.col(c)
        if dict(records.dtypes)[c].startswith("timestamp"):
            col = F.unix_micros(col)
        order_fields.append((-col.cast("long")).alias(f"_o_{c}"))
    order_fields += [F.col(c).alias(f"_t_{c}") for c in then_smallest]
    payload = [F.col(c).alias(c) for c in keep]
    best = F.min(F.struct(*order_fields, *payload)).alias("_best")
    grouped = records.groupBy(key).agg(best, F.count(F.lit(1)).alias("copies"))
    return grouped.select(key, *[F.col("_best")[c].alias(c) for c in keep], "copies")
