"""Screening products against the average price.

The price is the fourth field read as a decimal number; lines without a valid
price are left out of the mean and of the output and are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import aggregates, records
from recordflow.plans import ingest
from recordflow.functions.text import join_first, split_fields
from recordflow.session import new_work_folder
from recordflow.sinks.files import HadoopFiles


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the true mean of all valid prices and their count."""
    return aggregates.global_mean(ingest.valid_prices(spark, data_dir), "price")


def scalar_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid price row with the whole-input mean attached."""
    prices = ingest.valid_prices(spark, data_dir)
    return aggregates.with_scalar(prices, "mean_price", aggregates.mean_value(prices))


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows at or above the mean of all valid prices."""
    prices = ingest.valid_prices(spark, data_dir)
    return aggregates.at_or_above(prices, "price", aggregates.mean_value(prices))


def price_screen_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid products priced at or above the mean price of their own type."""
    products = ingest.valid_products(spark, data_dir).select(
        "line_id", F.col("ProductTypeId").alias("product_type_id"), F.col("Price").alias("price")
    )
    screened = aggregates.at_or_above_group_mean(products, "product_type_id", "price", "type_mean")
    return screened.select("line_id", "product_type_id", "price", "type_mean")


PRICED = "priced"
QUARANTINE = "quarantine"


def route_prices(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Header-filtered lines with their price and report line, or their problem, in one pass.

    ``kind`` is ``priced`` (line_id, price, report) or ``quarantine``
    (line_id, file, line_no, line, problem).  Both have the columns of ``keep`` too.
    """
    priced = records.extract_numeric(lines, keep=(*records.LINE_COLUMNS, *keep))
    good = F.col("problem").isNull()
    report = F.concat(F.lit("product info: "), join_first(split_fields(F.col("line")), 4))
    return priced.select(
        "line_id",
        F.when(good, F.col("price")).alias("price"),
        F.when(good, report).alias("report"),
        *[F.when(~good, F.col(c)).alias(c) for c in ("file", "line_no", "line")],
        "problem",
        *keep,
        F.when(good, F.lit(PRICED)).otherwise(F.lit(QUARANTINE)).alias("kind"),
    )


def screen(priced: DataFrame) -> DataFrame:
    """Priced rows (line_id, price, report) at or above the mean of all of them."""
    return aggregates.at_or_above(priced, "price", aggregates.mean_value(priced))


def price_screen_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report the products priced at or above the average of all valid prices.

    One pass over the lines writes ``prices/kind=priced`` and
    ``prices/kind=quarantine`` (lines without a valid price); the screen then
    reads the narrow priced table twice (mean, then filter), writes the
    screened rows to ``rows/`` and the labelled lines to the text files of ``report/``.
    Returns the published rows.
    """
    if out_dir is None:
        out_dir = new_work_folder(spark, "price-screen")
    out_dir = out_dir.rstrip("/")
    route_prices(ingest.product_rows(spark, data_dir)).write.mode("overwrite").partitionBy("kind").parquet(
        f"{out_dir}/prices"
    )
    priced_dir = f"{out_dir}/prices/kind={PRICED}"
    schema = "line_id bigint, price double, report string"
    if HadoopFiles(spark).exists(priced_dir):
        priced = spark.read.schema(schema).parquet(priced_dir)
    else:
        priced = spark.createDataFrame([], schema)
    screen(priced).write.mode("overwrite").parquet(f"{out_dir}/rows")
    published = spark.read.parquet(f"{out_dir}/rows")
    published.select("report").write.mode("overwrite").text(f"{out_dir}/report")
    return published
