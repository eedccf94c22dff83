"""All three reports from folders of delivered text files, each on its own.

A report that the data does not allow (the co-group report, when a key has several records)
is named with the reason; the others are delivered all the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans import catalog, cogroup_report, ingest, price_screen
from recordflow.plans.current_reports import without_cr
from recordflow.session import new_work_folder

# Each report's job and the column that holds its lines.
REPORTS = {
    "catalog": (catalog.catalog_join_job, "text"),
    "price": (price_screen.price_screen_job, "report"),
    "cogroup": (cogroup_report.cogroup_report_job, "line"),
}
# The error condition of a job that stops on purpose because of what the data holds.
DATA_ERROR = "USER_RAISED_EXCEPTION"


def delivered_reports_job(spark: SparkSession, products: str, types: str, out_dir: str | None = None) -> DataFrame:
    """Run the catalog, price and co-group reports over text files; return their lines as ``report, line``.

    ``products`` and ``types`` each name a file or a folder.  Every report has a folder of its own
    under ``out_dir``, with its rows, its file and the lines that it could not parse.  Reports that
    the data does not allow have no rows and no file, and are listed with the reason in
    ``failed/``.  Any other error ends the job, after the remaining reports have had their turn.
    """
    out_dir = (out_dir or new_work_folder(spark, "delivered-reports")).rstrip("/")
    data_dir = ingest.load_text_files(spark, products, types, new_work_folder(spark, "delivered"))
    lines, failed, errors = [], [], []
    for report, (job, column) in REPORTS.items():
        try:
            rows = job(spark, data_dir, f"{out_dir}/{report}")
        except PySparkException as error:
            if error.getCondition() == DATA_ERROR:
                failed.append((report, (error.getMessageParameters() or {}).get("errorMessage") or str(error)))
            else:
                errors.append(error)
        else:
            lines.append(rows.select(F.lit(report).alias("report"), without_cr(F.col(column)).alias("line")))
    spark.createDataFrame(failed, "report string, reason string").write.mode("overwrite").parquet(f"{out_dir}/failed")
    if errors:
        raise errors[0]
    return reduce(DataFrame.unionByName, lines, spark.createDataFrame([], "report string, line string"))
