"""A joined report for delimited files of any layout.

The catalog jobs know their two record layouts.  Here the layouts are data: a Spark
schema per side names and types the positional fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import render_line
from recordflow.operators import joins, records
from recordflow.sinks.text import write_report
from recordflow.sources.text import read_lines


def read_records(
    spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",", header_gap: str = " "
) -> DataFrame:
    """The lines of a file or folder parsed by ``schema``, with ``file``, ``line`` and ``problem``.

    The header is the schema's field names joined by the delimiter and ``header_gap``.
    """
    lines = records.header_filter(read_lines(spark, path), f"{delimiter}{header_gap}".join(schema.fieldNames()))
    return records.parse_delimited(lines, records.fields_from_schema(schema), ("file", "line"), delimiter=delimiter)


def join_report(
    spark: SparkSession,
    dimension: tuple[str, T.StructType],
    facts: tuple[str, T.StructType],
    on: tuple[str, str],
    columns: list[str],
    out_dir: str,
    how: str = "right",
    delimiter: str = ",",
    header_gap: str = " ",
) -> DataFrame:
    """Join two deliveries and publish the chosen ``columns`` as ``report.csv``.

    ``dimension`` (the smaller side) and ``facts`` are (path, schema) pairs, joined where
    the ``on`` fields are equal; ``how`` is as in :func:`joins.dimension_join`.  A column
    that both layouts have comes from the facts.  Headers, read and written, are field names
    joined by the delimiter and ``header_gap``.  The joined rows go to ``rows/`` and
    unparsable lines to ``quarantine/``.  Returns the published rows.
    """
    out_dir = out_dir.rstrip("/")
    sides, rejected = [], []
    for prefix, (path, schema) in (("d_", dimension), ("f_", facts)):
        parsed = read_records(spark, path, schema, delimiter, header_gap)
        sides.append(records.valid(parsed).select(*[F.col(c).alias(prefix + c) for c in schema.fieldNames()]))
        rejected.append(parsed.where(F.col("problem").isNotNull()).select("file", "line", "problem"))
    joined = joins.dimension_join(*sides, f"d_{on[0]}", f"f_{on[1]}", how)
    source = {c: ("f_" if c in facts[1].fieldNames() else "d_") + c for c in columns}
    joined.select(*[F.col(s).alias(c) for c, s in source.items()]).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rejected[0].unionByName(rejected[1]).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    published = spark.read.parquet(f"{out_dir}/rows")
    lines = published.select(render_line(*columns, separator=delimiter))
    write_report(lines, f"{out_dir}/report.csv", f"{delimiter}{header_gap}".join(columns))
    return published
