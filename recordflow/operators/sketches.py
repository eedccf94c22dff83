"""Estimates and rankings that size a job before it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation.  0.01 gives 2^14 registers, a
# standard error of 1.04 / 128 = 0.81%, so a 2% bound holds at about 2.5
# standard errors (about 98.6% of runs).  Each task ships one 13 KB register
# set, whatever the data size.
DISTINCT_RSD = 0.01


def approx_distinct_keys(inputs: list[DataFrame], key: str = "key", rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``estimated_keys`` (distinct non-null keys across inputs) and ``exact_input_rows``.

    A single pass with a mergeable sketch: each task builds a HyperLogLog++
    register set, and only the registers are shuffled, never the keys.
    """
    keys = inputs[0].select(F.col(key).alias("_k"))
    for df in inputs[1:]:
        keys = keys.unionByName(df.select(F.col(key).alias("_k")))
    return keys.agg(
        F.approx_count_distinct("_k", rsd).cast("double").alias("estimated_keys"),
        F.count(F.lit(1)).alias("exact_input_rows"),
    )


def right_join_size(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """One row: ``estimated_rows`` of ``dim`` right-joined to ``fact`` and ``exact_fact_rows``.

    Each side is reduced to one count per key (map-side partial aggregation),
    and the row count is the sum over fact keys of ``fact_count * max(1,
    dim_count)``.  No row-level join runs, and the result is exact.
    """
    dc = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_dn")
    )
    fc = fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count(F.lit(1)).alias("_fn"))
    joined = fc.join(dc, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("_fn") * F.greatest(F.coalesce(F.col("_dn"), F.lit(0)), F.lit(1))), F.lit(0))
        .cast("double")
        .alias("estimated_rows"),
        F.coalesce(F.sum("_fn"), F.lit(0)).cast("long").alias("exact_fact_rows"),
    )


def top_keys(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most rows (ties to the smaller key).

    Columns: ``rank`` (1 = most rows), the key as ``key``, ``rows`` and
    ``share`` of all rows.  Counting is a partial aggregate; the top ``k``
    is a bounded take-ordered step, so only ``k`` rows per task move; the row
    total is a sum of the same counts, which Spark takes from the same shuffle.
    """
    counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("key").asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key").asc_nulls_last()))
    )
    return ranked.select(
        F.col("rank").cast("int"), "key", "rows", (F.col("rows") / total).cast("double").alias("share")
    )
