"""Loading delivered product and type lines: filtering, parsing, keying, auditing.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the raw
tables (see :mod:`recordflow.sources.tables`).  They return lazy DataFrames;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import dedup, records
from recordflow.operators.records import PRODUCT_HEADER, TYPE_HEADER
from recordflow.sinks.text import write_report
from recordflow.session import new_work_folder
from recordflow.sources import tables
from recordflow.sources.text import read_numbered_lines


def load_text_files(spark: SparkSession, products: str, types: str, data_dir: str) -> str:
    """Read delivered text files into the line tables of ``data_dir``, which every job takes.

    ``products`` and ``types`` each name a file or a folder of files.  A line's id is
    fixed by writing it, so later reads of the tables agree.  Returns ``data_dir``.
    """
    for root, name, columns in (
        (products, tables.PRODUCT_LINES, tables.PRODUCT_LINE_COLUMNS),
        (types, tables.TYPE_LINES, tables.TYPE_LINE_COLUMNS),
    ):
        lines = read_numbered_lines(spark, root).withColumn("line_no", F.col("line_no").cast("int"))
        lines.withColumn("line_id", F.monotonically_increasing_id()).select(*columns).write.parquet(
            tables.table_path(data_dir, name)
        )
    return data_dir


def product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines without headers and empty lines."""
    return records.header_filter(tables.product_lines(spark, data_dir), PRODUCT_HEADER)


def type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-type lines without headers and empty lines."""
    return records.header_filter(tables.type_lines(spark, data_dir), TYPE_HEADER)


def header_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines kept by the header filter: line_id, file, line_no, line."""
    return product_rows(spark, data_dir).select("line_id", "file", "line_no", "line")


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines parsed into the four-field product schema, with a problem per line."""
    return records.parse_products(product_rows(spark, data_dir))


def typed_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`typed_ingest`, but the job fails on the first unparsable line."""
    return records.fail_on_problem(typed_ingest(spark, data_dir), "products")


def type_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type lines parsed into the two-field type schema, with a problem per line."""
    return records.parse_types(type_rows(spark, data_dir))


def type_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.fail_on_problem(type_ingest(spark, data_dir), "product types")


def valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed product rows without problem: line_id, ProductId, ProductName, ProductTypeId, Price."""
    return records.valid(typed_ingest(spark, data_dir))


def valid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed type rows without problem: line_id, ProductTypeId, ProductType."""
    return records.valid(type_ingest(spark, data_dir))


def key_by_field(spark: SparkSession, data_dir: str, key_index: int = 0, width: int = 4) -> DataFrame:
    """Product lines keyed by one field as an integer, the first ``width`` raw fields as value."""
    return records.key_by_field(product_rows(spark, data_dir), key_index, width)


def extract_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price field of each product line as a double: line_id, price, problem."""
    return records.extract_numeric(product_rows(spark, data_dir))


def extract_numeric_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.fail_on_problem(extract_numeric(spark, data_dir), "prices")


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines with a valid decimal price: line_id, price."""
    return extract_numeric(spark, data_dir).where(F.col("problem").isNull()).select("line_id", "price")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """'product info: ' plus the first four raw fields, for lines with at least four fields."""
    return records.report_lines(product_rows(spark, data_dir))


def product_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines that fail to parse: line_id, file, line_no, line, problem."""
    return records.quarantine_products(tables.product_lines(spark, data_dir))


def type_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type lines that fail to parse: line_id, file, line_no, line, problem."""
    return records.quarantine_types(tables.type_lines(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered product file accounting for every line.

    header_lines + blank_lines + valid_rows + problem_rows = lines.  A single
    grouped aggregate over one projection of the lines: partial per task, one
    row per file after the shuffle.
    """
    lines = tables.product_lines(spark, data_dir)
    parsed = records.parse_products(lines, keep=("file", "arrived_at", "line_no", "line"))
    kind_header = F.col("line").contains(PRODUCT_HEADER)
    kind_blank = (F.col("line") == "") & ~kind_header
    skipped = kind_header | kind_blank
    return parsed.groupBy("file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind_header).alias("header_lines"),
        F.count_if(kind_blank).alias("blank_lines"),
        F.count_if(~skipped & F.col("problem").isNull()).alias("valid_rows"),
        F.count_if(~skipped & F.col("problem").isNotNull()).alias("problem_rows"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def duplicate_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line texts delivered two or more times: line, copies, files, first_line_id."""
    return dedup.repeated_lines(product_rows(spark, data_dir))


def conflicting_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids parsed in two or more versions (name, type, price)."""
    found = dedup.multi_version_ids(
        valid_products(spark, data_dir), "ProductId", ["ProductName", "ProductTypeId", "Price"]
    )
    return found.select(
        F.col("ProductId").alias("product_id"),
        "versions",
        F.col("rows").alias("product_rows"),
        F.col("first_row_id").alias("first_line_id"),
        F.col("last_row_id").alias("last_line_id"),
    )


def write_lines_report(
    spark: SparkSession, data_dir: str, prefix: str | None = None, suffix: str = ".csv",
    header: str = PRODUCT_HEADER,
) -> DataFrame:
    """Write the header-filtered product lines to one file ``prefix + suffix``, header first.

    Returns the written file read back: ``ordinal`` (0 for the header, then
    1..n in file order) and ``line``.  Without ``prefix`` the file goes to a
    new folder under the session's shared work folder.
    """
    if prefix is None:
        prefix = new_work_folder(spark, "lines-report") + "/products"
    kept = new_work_folder(spark, "kept-lines")
    header_filter(spark, data_dir).select("line").write.parquet(kept)
    target = write_report(spark.read.parquet(kept), prefix + suffix, header)
    back = read_numbered_lines(spark, target)
    return back.select((F.col("line_no") - 1).alias("ordinal"), "line")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid product line with the previous price of the same product id.

    Lines are ordered by delivery: the file's arrival time, then the file
    name, then the line number.  Columns: product_id, version (1 for the first
    delivery of the id), line_id, file, arrived_at, price, previous_price
    (null for the first), price_change.

    An id has few lines, so one window per id orders them in a single shuffle.
    """
    parsed = records.valid(
        records.parse_products(product_rows(spark, data_dir), keep=("line_id", "file", "line_no", "arrived_at"))
    )
    delivered = Window.partitionBy("ProductId").orderBy("arrived_at", "file", "line_no")
    previous = F.lag("Price").over(delivered)
    return parsed.select(
        F.col("ProductId").alias("product_id"),
        F.row_number().over(delivered).cast("long").alias("version"),
        "line_id",
        "file",
        "arrived_at",
        F.col("Price").alias("price"),
        previous.alias("previous_price"),
        (F.col("Price").cast("long") - previous).alias("price_change"),
    )
