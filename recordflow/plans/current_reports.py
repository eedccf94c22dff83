"""The catalog and co-group reports over the current record of every product and type.

Deliveries repeat and correct earlier ones, so a key may have many lines.  The reports over
all lines then repeat products or fail; these reports first settle each key on its latest
record, and repeated keys cannot stop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import join_first, render_line, split_fields
from recordflow.operators import cogroup as cg
from recordflow.operators import dedup, joins, records
from recordflow.plans import ingest
from recordflow.plans.catalog import CATALOG_FILE, CATALOG_HEADER
from recordflow.plans.cogroup_report import COGROUP_FILE, COGROUP_HEADER
from recordflow.session import new_work_folder
from recordflow.sinks.text import write_report

REPORT_FILES = {"catalog": (CATALOG_FILE, CATALOG_HEADER), "cogroup": (COGROUP_FILE, COGROUP_HEADER)}


def without_cr(line: Column) -> Column:
    """A report line without the carriage returns of delivered CRLF files."""
    return F.translate(line, "\r", "")


def _parsed_once(parsed: DataFrame, quarantine: str) -> DataFrame:
    """Write parsed lines down, publish those with a problem under ``quarantine``, and return the valid ones."""
    spark = parsed.sparkSession
    folder = new_work_folder(spark, "parsed")
    parsed.write.parquet(folder)
    written = spark.read.parquet(folder)
    bad = written.where(F.col("problem").isNotNull())
    bad.select(*records.LINE_COLUMNS, "problem").write.mode("overwrite").parquet(quarantine)
    return records.valid(written)


def current_products(products: DataFrame) -> DataFrame:
    """Per ProductId the latest delivered record (ties: the larger line id), with its raw fields as ``product``."""
    kept = ["ProductName", "ProductTypeId", "Price", "line"]
    current = dedup.latest_per_key(products, "ProductId", ["arrived_at", "line_id"], [], kept)
    return current.select("ProductId", *kept[:3], join_first(split_fields("line"), 4).alias("product"))


def current_types(types: DataFrame) -> DataFrame:
    """Per type id the record with the largest line id: ``type_id, ProductType`` and its raw fields as ``product_type``."""
    current = dedup.latest_per_key(types, "ProductTypeId", ["line_id"], [], ["ProductType", "line"])
    return current.select(
        F.col("ProductTypeId").alias("type_id"), "ProductType", join_first(split_fields("line"), 2).alias("product_type")
    )


def report_rows(products: DataFrame, types: DataFrame) -> DataFrame:
    """``report, key, line`` of both reports, from current products and types."""
    joined = joins.dimension_join(types.select("type_id", "ProductType"), products, "type_id", "ProductTypeId", "right")
    catalog = joined.select(
        F.lit("catalog").alias("report"),
        F.col("ProductId").alias("key"),
        without_cr(render_line("ProductId", "ProductName", "Price", "ProductType")).alias("line"),
    )
    keyed = {
        "product": products.select(F.col("ProductId").alias("key"), F.col("product").alias("value")),
        "product_type": types.select(F.col("type_id").alias("key"), F.col("product_type").alias("value")),
    }
    single = cg.single_value_per_key(keyed)
    side_by_side = F.concat_ws(",", F.col("key").cast("string"), "product", "product_type")
    return catalog.unionByName(single.select(F.lit("cogroup").alias("report"), "key", without_cr(side_by_side).alias("line")))


def current_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``products.csv`` and ``group_products.csv`` over current records only; return ``report, key, line``.

    The catalog has one line per product.  The co-group report has one line per id that is a
    current product's or a current type's, ``0`` standing for a missing side.  Unparsable lines go
    to ``quarantine/``.  Each delivery is parsed once.  A rerun replaces both files whole.
    """
    out_dir = (out_dir or new_work_folder(spark, "current-reports")).rstrip("/")
    delivered = records.parse_products(ingest.product_rows(spark, data_dir), keep=(*records.LINE_COLUMNS, "arrived_at"))
    products = _parsed_once(delivered, f"{out_dir}/quarantine/products")
    types = _parsed_once(
        records.parse_types(ingest.type_rows(spark, data_dir), keep=records.LINE_COLUMNS), f"{out_dir}/quarantine/types"
    )
    staged = new_work_folder(spark, "current-products")
    current_products(products).write.parquet(staged)
    rows = report_rows(spark.read.parquet(staged), current_types(types))
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    published = spark.read.parquet(f"{out_dir}/rows")
    for report, (name, header) in REPORT_FILES.items():
        write_report(published.where(F.col("report") == report).select("line"), f"{out_dir}/{name}", header)
    return published
