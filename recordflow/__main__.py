"""Run a job from the command line.

    spark-submit -m recordflow catalog --data /raw --out /out/catalog
    python -m recordflow price-screen --data /raw --out /out/screen
    python -m recordflow catalog --products products.csv --types product_types.csv --out /out/catalog

The Spark session comes from the environment (``spark-submit`` settings, or
a local session when none is configured).  Every job prints the number of
rows it published.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from recordflow.plans import catalog, cogroup_report, ingest, price_screen, schema_files, votes
from recordflow.session import new_work_folder

JOBS = {
    "catalog": lambda spark, a: catalog.run_catalog_job(spark, a.data, a.out, "right", a.strict),
    "catalog-full": lambda spark, a: catalog.run_catalog_job(spark, a.data, a.out, "full", a.strict),
    "catalog-sharded": lambda spark, a: catalog.run_catalog_job(spark, a.data, a.out, "right", a.strict, a.shards),
    "cogroup-report": lambda spark, a: cogroup_report.cogroup_report_job(spark, a.data, a.out),
    "price-screen": lambda spark, a: price_screen.price_screen_job(spark, a.data, a.out),
    "vote-export": lambda spark, a: votes.vote_conform_job(spark, a.data, a.out),
    "schema-vote-export": lambda spark, a: schema_files.schema_file_export_job(spark, a.data, a.schema, a.out),
    "typed-vote-export": lambda spark, a: votes.typed_vote_export_job(spark, a.data, a.out),
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordflow", description="Run a recordflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder holding the raw parquet tables")
    parser.add_argument("--products", help="delivered product text file or folder, instead of --data")
    parser.add_argument("--types", help="delivered product-type text file or folder, instead of --data")
    parser.add_argument("--out", required=True, help="output folder of the job")
    parser.add_argument("--strict", action="store_true", help="fail on the first unparsable line")
    parser.add_argument("--shards", type=int, default=4, help="report files for catalog-sharded")
    parser.add_argument("--schema", help="schema file of schema-vote-export")
    args = parser.parse_args(argv)
    if not args.data and not (args.products and args.types):
        parser.error("give --data, or both --products and --types")
    if spark is None:
        spark = SparkSession.builder.appName(f"recordflow-{args.job}").getOrCreate()
    if not args.data:
        args.data = ingest.load_text_files(spark, args.products, args.types, new_work_folder(spark, "delivered"))
    rows = JOBS[args.job](spark, args).count()
    print(f"{args.job}: {rows} rows published to {args.out}")
    return rows


if __name__ == "__main__":
    main()
