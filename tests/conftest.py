"""Shared fixtures: one local Spark session, the test-data folder, and sample files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from recordflow.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("recordflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="recordflow-test-")


# The catalog's sample delivery: four products and three product types.
PRODUCT_FILE = [
    "ProductId, ProductName, ProductTypeId, Price",
    "1, chair, 1, 100",
    "2, table, 1, 200",
    "3, fish tank (small), 3, 250",
    "4, Microwave, 5, 260",
]
TYPE_FILE = [
    "ProductTypeId, ProductType",
    "1, furniture",
    "2, fish tank",
    "5, electric",
]


def line_rows(lines: list[str], file: str = "f.csv", first_id: int = 1) -> list[tuple]:
    """(line_id, file, line_no, line) rows for the given lines of one file."""
    return [(first_id + i, file, i + 1, line) for i, line in enumerate(lines)]


LINE_SCHEMA = "line_id bigint, file string, line_no int, line string"


@pytest.fixture()
def sample_dir(spark, workdir) -> str:
    """A data folder holding the sample delivery as raw line tables."""
    import datetime as dt

    arrived = dt.datetime(2026, 3, 14, 9, 30)
    products = [r[:3] + (arrived,) + r[3:] for r in line_rows(PRODUCT_FILE, "products.csv")]
    spark.createDataFrame(
        products, "line_id bigint, file string, line_no int, arrived_at timestamp, line string"
    ).coalesce(1).write.parquet(f"{workdir}/product_lines.parquet")
    spark.createDataFrame(line_rows(TYPE_FILE, "product_types.csv"), LINE_SCHEMA).coalesce(1).write.parquet(
        f"{workdir}/type_lines.parquet"
    )
    votes = [
        (1, dt.datetime(2026, 3, 1), {"id": "1", "creation_date": "2019-10-28 00:00:00 UTC", "post_id": "1", "vote_type_id": "1"}),
        (1, dt.datetime(2026, 3, 1), {"id": "2", "creation_date": "2019-10-29 00:00:00 UTC", "post_id": "2", "vote_type_id": "2"}),
    ]
    spark.createDataFrame(votes, "export_id bigint, exported_at timestamp, record map<string,string>").write.parquet(
        f"{workdir}/vote_rows.parquet"
    )
    return workdir
