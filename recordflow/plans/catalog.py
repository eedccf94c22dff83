"""The product catalog: joining product types to products and writing the report.

Types are the left side and products the right side.  Only rows that parse
take part; unparsable lines are quarantined.  Join planning (broadcast of a
measured type table, or a salted shuffle join) is in
:mod:`recordflow.operators.joins`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import render_line
from recordflow.operators import joins, records, sketches
from recordflow.plans import ingest
from recordflow.session import new_work_folder
from recordflow.sinks.files import HadoopFiles
from recordflow.sinks.text import write_report, write_sharded_report
from recordflow.sources.text import read_lines

# Header of the catalog report file.
CATALOG_HEADER = "ProductId, ProductName, Price, ProductType"
CATALOG_FILE = "products.csv"

TYPE_SIDE = ("type_line_id", "type_id", "type_name")
PRODUCT_SIDE = ("product_line_id", "product_id", "product_name", "product_type_id", "price")
JOINED_COLUMNS = TYPE_SIDE + PRODUCT_SIDE


def type_side(types: DataFrame) -> DataFrame:
    """Valid parsed type rows, named for the left side of the catalog join."""
    return types.select(
        F.col("line_id").alias("type_line_id"),
        F.col("ProductTypeId").alias("type_id"),
        F.col("ProductType").alias("type_name"),
    )


def product_side(products: DataFrame) -> DataFrame:
    """Valid parsed product rows, named for the right side of the catalog join."""
    return products.select(
        F.col("line_id").alias("product_line_id"),
        F.col("ProductId").alias("product_id"),
        F.col("ProductName").alias("product_name"),
        F.col("ProductTypeId").alias("product_type_id"),
        F.col("Price").alias("price"),
    )


def sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        type_side(ingest.valid_types(spark, data_dir)),
        product_side(ingest.valid_products(spark, data_dir)),
    )


def join_types_products(types: DataFrame, products: DataFrame, how: str = "right",
                        product_key: str = "product_type_id", **plan) -> DataFrame:
    """Types joined to products, ``type_id == product_key``; see :func:`joins.dimension_join`."""
    return joins.dimension_join(types, products, "type_id", product_key, how, **plan).select(*JOINED_COLUMNS)


def join_right_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid product with its matching type rows (type columns null when none)."""
    types, products = sides(spark, data_dir)
    return join_types_products(types, products, "right")


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs, unmatched products and unused types."""
    types, products = sides(spark, data_dir)
    return join_types_products(types, products, "full")


def join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid type with its products (product columns null when none)."""
    types, products = sides(spark, data_dir)
    return join_types_products(types, products, "left")


def join_inner(spark: SparkSession, data_dir: str, left_key: str = "ProductTypeId",
               right_key: str = "ProductId") -> DataFrame:
    """Inner join on keys with different names: a type's id equals a product's ``right_key``."""
    left_names = {"ProductTypeId": "type_id"}
    right_names = {"ProductId": "product_id", "ProductTypeId": "product_type_id", "Price": "price"}
    types, products = sides(spark, data_dir)
    return joins.dimension_join(types, products, left_names[left_key], right_names[right_key], "inner").select(
        *JOINED_COLUMNS
    )


def join_using(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Join on the field both sides name ProductTypeId, keeping both key columns."""
    if how not in ("inner", "left", "right"):
        raise ValueError("join kind must be inner, left or right")
    types, products = sides(spark, data_dir)
    return join_types_products(types, products, how)


def flatten(joined: DataFrame) -> DataFrame:
    """The catalog report line per joined row: ProductId,ProductName,Price,ProductType.

    Values of an absent side print as ``null``; a present empty name prints as
    nothing.
    """
    return joined.select(
        "type_line_id",
        "product_line_id",
        render_line("product_id", "product_name", "price", "type_name").alias("text"),
    )


def join_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(join_right_outer(spark, data_dir))


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid products whose type id names no valid type."""
    types, products = sides(spark, data_dir)
    return joins.fact_rows_without_match(products, types, "product_type_id", "type_id").select(
        "product_line_id", "product_id", "product_type_id"
    )


def unused_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid types that no valid product refers to."""
    types, products = sides(spark, data_dir)
    return joins.dim_rows_without_match(types, products, "type_id", "product_type_id").select(*TYPE_SIDE)


def join_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the inner, left, right and full joins and of each unmatched side."""
    types, products = sides(spark, data_dir)
    return joins.join_cardinalities(types, products, "type_id", "product_type_id")


def join_key_skew(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` product type ids with the most valid products, and their share."""
    top = sketches.top_keys(ingest.valid_products(spark, data_dir), "ProductTypeId", k)
    return top.select("rank", F.col("key").alias("type_id"), F.col("rows").alias("product_rows"), "share")


def approx_join_output_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the catalog right outer join will produce, from per-key counts, before running it."""
    types, products = sides(spark, data_dir)
    size = sketches.right_join_size(types, products, "type_id", "product_type_id")
    return size.select("estimated_rows", F.col("exact_fact_rows").alias("exact_product_rows"))


def catalog_rows(joined: DataFrame) -> DataFrame:
    """Catalog job rows from joined rows: ids, product fields, type name and report text."""
    return joined.select(
        "product_line_id",
        "type_line_id",
        F.col("product_id").alias("ProductId"),
        F.col("product_name").alias("ProductName"),
        F.col("price").alias("Price"),
        F.col("type_name").alias("ProductType"),
        render_line("product_id", "product_name", "price", "type_name").alias("text"),
    )


ROWS = "rows"
QUARANTINE = "quarantine"


def route_catalog(types: DataFrame, lines: DataFrame, how: str = "right", broadcast: bool | None = None) -> DataFrame:
    """Parse header-filtered product lines and join them to ``types`` in one pass.

    Every parsed line goes through the join: a line with a problem has a null
    type id, matches no type, and comes out with ``kind`` = ``quarantine``
    and its line, position and problem; every other row has ``kind`` =
    ``rows`` and the catalog columns.  One write partitioned by ``kind`` then
    publishes both, so the lines are read and parsed once.
    """
    parsed = records.parse_delimited(lines, records.PRODUCT_FIELDS, keep=records.LINE_COLUMNS)
    products = parsed.select(
        F.col("line_id").alias("product_line_id"),
        F.col("ProductId").alias("product_id"),
        F.col("ProductName").alias("product_name"),
        F.col("ProductTypeId").alias("product_type_id"),
        F.col("Price").alias("price"),
        *[F.col(c).alias(f"_{c}") for c in ("file", "line_no", "line", "problem")],
    )
    joined = joins.dimension_join(types, products, "type_id", "product_type_id", how, broadcast=broadcast)
    good = F.col("_problem").isNull()
    return joined.select(
        F.when(good, F.col("product_line_id")).alias("product_line_id"),
        F.when(good, F.col("type_line_id")).alias("type_line_id"),
        F.when(good, F.col("product_id")).alias("ProductId"),
        F.when(good, F.col("product_name")).alias("ProductName"),
        F.when(good, F.col("price")).alias("Price"),
        F.when(good, F.col("type_name")).alias("ProductType"),
        F.when(good, render_line("product_id", "product_name", "price", "type_name")).alias("text"),
        F.when(~good, F.col("product_line_id")).alias("line_id"),
        F.col("_file").alias("file"),
        F.col("_line_no").alias("line_no"),
        F.col("_line").alias("line"),
        F.col("_problem").alias("problem"),
        F.when(good, F.lit(ROWS)).otherwise(F.lit(QUARANTINE)).alias("kind"),
    )


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_line_id", T.LongType()),
        T.StructField("type_line_id", T.LongType()),
        T.StructField("ProductId", T.IntegerType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Price", T.IntegerType()),
        T.StructField("ProductType", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def _kind_table(spark: SparkSession, out_dir: str, kind: str, schema: T.StructType) -> DataFrame:
    folder = f"{out_dir.rstrip('/')}/catalog/kind={kind}"
    if not HadoopFiles(spark).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _raise_first_problem(parsed: DataFrame, what: str) -> None:
    first = parsed.where(F.col("problem").isNotNull()).select("line_id", "problem").limit(1).collect()
    if first:
        raise ValueError(f"{what}: unparsable line {first[0]['line_id']}: {first[0]['problem']}")


def _add_unused_types(types: DataFrame, published: DataFrame, folder: str) -> None:
    """Append the types that no published product row names, so that the products are parsed only once."""
    used = published.select(F.col("type_line_id").alias("_used")).where("_used is not null").distinct()
    unused = types.join(used, F.col("type_line_id") == F.col("_used"), "left_anti")
    nothing = F.lit(None)
    rows = unused.select(
        nothing.cast("long").alias("product_line_id"),
        "type_line_id",
        nothing.cast("int").alias("ProductId"),
        nothing.cast("string").alias("ProductName"),
        nothing.cast("int").alias("Price"),
        F.col("type_name").alias("ProductType"),
        render_line(nothing, nothing, nothing, "type_name").alias("text"),
        F.lit(ROWS).alias("kind"),
    )
    rows.write.mode("append").partitionBy("kind").parquet(folder)


def run_catalog_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: str = "right",
    strict: bool = False,
    shards: int | None = None,
) -> DataFrame:
    """Parse, join and publish the catalog; return the published rows.

    Writes under ``out_dir`` (a new folder under the shared work folder when
    not given):

    * ``catalog/kind=rows/`` the catalog rows and ``catalog/kind=quarantine/``
      the unparsable product lines with their problem, from one pass,
    * ``quarantine_types/`` the unparsable type lines,
    * ``products.csv`` the report (header, then one text line per row), or
      with ``shards`` that many report files under ``report/``, each starting
      with the header.

    A rerun replaces the tables whole; the report file only appears when
    complete and replaces an earlier one in one rename.  With ``strict`` the
    job fails on the first unparsable line and publishes nothing, as a
    fail-fast loader would.
    """
    if out_dir is None:
        out_dir = new_work_folder(spark, "catalog")
    out_dir = out_dir.rstrip("/")
    if strict:
        _raise_first_problem(ingest.typed_ingest(spark, data_dir), "products")
        _raise_first_problem(ingest.type_ingest(spark, data_dir), "product types")
    types = type_side(ingest.valid_types(spark, data_dir))
    routed = route_catalog(types, ingest.product_rows(spark, data_dir), "right" if how == "full" else how)
    routed.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/catalog")
    if how == "full":
        _add_unused_types(types, catalog_table(spark, out_dir), f"{out_dir}/catalog")
    ingest.type_line_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine_types")
    published = catalog_table(spark, out_dir)
    if shards is None:
        write_report(published.select("text"), f"{out_dir}/{CATALOG_FILE}", CATALOG_HEADER)
    else:
        write_sharded_report(published.select("text"), f"{out_dir}/report", CATALOG_HEADER, shards, "products")
    return published


def catalog_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The catalog rows a job published under ``out_dir``."""
    return _kind_table(spark, out_dir, ROWS, CATALOG_SCHEMA)


def product_quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The unparsable product lines a job published under ``out_dir``."""
    return _kind_table(spark, out_dir, QUARANTINE, QUARANTINE_SCHEMA)


def catalog_join_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship job: every valid product with its type name, published as a report."""
    return run_catalog_job(spark, data_dir, out_dir, how="right")


def catalog_full_join_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog report from the full outer join: unused types appear as ``null,null,null,name``."""
    return run_catalog_job(spark, data_dir, out_dir, how="full")


def catalog_join_sharded(spark: SparkSession, data_dir: str, shards: int = 4,
                         out_dir: str | None = None) -> DataFrame:
    """The catalog report written as ``shards`` files; returns their lines as (shard, line)."""
    if out_dir is None:
        out_dir = new_work_folder(spark, "catalog-sharded")
    run_catalog_job(spark, data_dir, out_dir, how="right", shards=shards)
    lines = read_lines(spark, f"{out_dir}/report")
    shard = F.regexp_extract(F.col("file"), r"-([0-9]+)-of-[0-9]+\.csv$", 1).cast("int")
    return lines.select(shard.alias("shard"), "line")


def catalog_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product type id found among valid products or valid types: product rows, min,
    max and mean price, and the number of type lines defining the id (0 for orphan
    products, 2 or more for ids defined twice).

    Two grouped aggregates (partial on the map side, so a hot type id costs one
    row per task) joined on the type id.
    """
    types, products = sides(spark, data_dir)
    prices = products.groupBy(F.col("product_type_id").alias("type_id")).agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )
    defined = types.groupBy("type_id").agg(F.count(F.lit(1)).alias("type_lines"))
    both = prices.join(defined, "type_id", "full")
    return both.select(
        "type_id",
        F.coalesce("product_rows", F.lit(0)).alias("product_rows"),
        "min_price",
        "max_price",
        "mean_price",
        F.coalesce("type_lines", F.lit(0)).alias("type_lines"),
    )


def type_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type ids defined by two or more valid type lines: ``type_id, type_lines, names,
    first_line_id, last_line_id``.  Each such id multiplies the catalog rows of its
    products, once per defining line; ``names`` counts distinct names (1 when the
    definitions agree)."""
    types = type_side(ingest.valid_types(spark, data_dir))
    per_name = types.groupBy("type_id", "type_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("type_line_id").alias("_lo"), F.max("type_line_id").alias("_hi")
    )
    per_id = per_name.groupBy("type_id").agg(
        F.sum("_n").cast("long").alias("type_lines"),
        F.count(F.lit(1)).alias("names"),
        F.min("_lo").alias("first_line_id"),
        F.max("_hi").alias("last_line_id"),
    )
    return per_id.where(F.col("type_lines") >= 2)


def type_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type names used by two or more type ids: ``type_name, type_ids, type_lines,
    min_type_id, max_type_id``.  A report keyed by name would merge these types.
    Names compare exactly (case and Unicode count)."""
    types = type_side(ingest.valid_types(spark, data_dir))
    per_id = types.groupBy("type_name", "type_id").agg(F.count(F.lit(1)).alias("_n"))
    per_name = per_id.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("type_ids"),
        F.sum("_n").cast("long").alias("type_lines"),
        F.min("type_id").alias("min_type_id"),
        F.max("type_id").alias("max_type_id"),
    )
    return per_name.where(F.col("type_ids") >= 2)


def catalog_changes_job(spark: SparkSession, data_dir: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """Products that are new or differ from their record as of ``since`` (UTC), for systems that load only changes.

    A product's record is its latest delivered one (ties: the larger line id).  Both
    records of a product come from one aggregate, partial on the map side.  A product
    that changed and changed back gives no row.
    """
    products = records.valid(records.parse_products(ingest.product_rows(spark, data_dir), keep=("line_id", "arrived_at")))
    fields = ["ProductName", "ProductTypeId", "Price"]
    record, delivered = F.struct(*fields), F.struct("arrived_at", "line_id")
    early = F.col("arrived_at") <= F.to_timestamp(F.lit(f"{since}+00:00"))
    latest = products.groupBy("ProductId").agg(
        F.max_by(record, delivered).alias("now"),
        F.max_by(F.when(early, record), F.when(early, delivered)).alias("old"),
    )
    return latest.where(F.col("old").isNull() | (F.col("now") != F.col("old"))).select(
        "ProductId",
        F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
        *[F.col("now")[f].alias(f) for f in fields],
        *[F.col("old")[f].alias(f"old_{f}") for f in fields],
    )
