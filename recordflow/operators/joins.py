"""Equi-joins between a dimension (product types) and a fact table (products).

The dimension is the left side and the fact table the right side, as in the
catalog: ``right`` keeps every fact row, ``left`` every dimension row, ``full``
both.  Outputs are flat: the dimension's columns, then the fact's columns; a
missing side is all nulls.

Plan choice
-----------
The fact table is the one that grows; the dimension normally does not.  So
the planner first *measures* the dimension (one small aggregate over it):

* If its estimated size is under ``broadcast_limit_bytes``, it is broadcast and
  the fact table is never shuffled.  Spark cannot broadcast a side whose rows
  must all be kept, so ``left`` and ``full`` joins are assembled as the
  broadcast part plus the dimension rows whose key no fact row carries; those
  are found with an anti-join against the fact table's *distinct* keys, which
  are pre-aggregated on the map side (a key held by a third of all rows costs
  one row per task, not a third of the data).
* Otherwise both sides are shuffled on the key.  Keys that hold more than
  ``hot_key_share`` of the fact rows are split: their fact rows are spread over
  ``salt_buckets`` buckets and their dimension rows are copied to each bucket,
  so no single task receives a hot key whole.  The set of hot keys is at most
  ``1 / hot_key_share`` keys, which bounds its broadcast.

Null keys never match, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 64
DEFAULT_HOT_KEY_SHARE = 0.001

JOIN_KINDS = ("inner", "left", "right", "full")


def estimated_bytes(df: DataFrame) -> Column:
    """An aggregate estimating the in-memory size of ``df``'s rows (fixed 16 bytes
    per column plus the bytes of every string column)."""
    width = F.lit(16 * len(df.columns))
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            width = width + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
    return F.sum(width.cast("long"))


def fits_broadcast(df: DataFrame, limit_bytes: int) -> bool:
    """Whether ``df`` is provably under ``limit_bytes``: it is measured, not guessed."""
    if limit_bytes <= 0:
        return False
    size = df.agg(estimated_bytes(df).alias("bytes")).first()["bytes"]
    return (size or 0) <= limit_bytes


def _null_columns(df: DataFrame) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]


def _dimension_only(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Dimension rows whose key no fact row carries, padded with null fact columns."""
    fact_keys = fact.select(F.col(fact_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = dim.join(fact_keys, dim[dim_key] == fact_keys["_k"], "left_anti")
    return unmatched.select(*dim.columns, *_null_columns(fact))


def _broadcast_join(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str, how: str) -> DataFrame:
    cond = dim[dim_key] == fact[fact_key]
    if how in ("inner", "right"):
        return F.broadcast(dim).join(fact, cond, how).select(*dim.columns, *fact.columns)
    matched_how = "inner" if how == "left" else "right"
    matched = F.broadcast(dim).join(fact, cond, matched_how).select(*dim.columns, *fact.columns)
    return matched.unionByName(_dimension_only(dim, fact, dim_key, fact_key))


def hot_keys(fact: DataFrame, fact_key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of ``fact``'s rows (at most ``1/share`` keys).

    The total row count is an uncorrelated scalar subquery, computed once.
    """
    total = fact.agg(F.count(F.lit(1))).scalar()
    counts = fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("_hot")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counts.where(F.col("_n") > total * F.lit(share)).select("_hot")


def _salted_join(
    dim: DataFrame,
    fact: DataFrame,
    dim_key: str,
    fact_key: str,
    how: str,
    buckets: int,
    share: float,
) -> DataFrame:
    hot = F.broadcast(hot_keys(fact, fact_key, share))
    # Fact rows of hot keys get a bucket from a hash of their whole content, so
    # a recomputed task assigns the same buckets; other rows stay in bucket 0.
    fact_tagged = fact.join(hot, fact[fact_key] == hot["_hot"], "left").select(
        *fact.columns,
        F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(buckets)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("_salt"),
    )
    # Dimension rows of hot keys are copied once per bucket.
    dim_tagged = dim.join(hot, dim[dim_key] == hot["_hot"], "left").select(
        *dim.columns,
        F.explode(
            F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ).alias("_salt_d"),
    )
    cond = (dim_tagged[dim_key] == fact_tagged[fact_key]) & (dim_tagged["_salt_d"] == fact_tagged["_salt"])
    matched_how = {"inner": "inner", "right": "right", "left": "inner", "full": "right"}[how]
    matched = dim_tagged.join(fact_tagged, cond, matched_how).select(*dim.columns, *fact.columns)
    if how in ("inner", "right"):
        return matched
    return matched.unionByName(_dimension_only(dim, fact, dim_key, fact_key))


def dimension_join(
    dim: DataFrame,
    fact: DataFrame,
    dim_key: str,
    fact_key: str,
    how: str = "right",
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    hot_key_share: float = DEFAULT_HOT_KEY_SHARE,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``dim`` (left) to ``fact`` (right) on ``dim_key == fact_key``.

    ``how`` is ``inner``, ``left`` (keep every dimension row), ``right`` (keep
    every fact row) or ``full``.  Column names of the two sides must not
    overlap.  ``broadcast`` passes a decision the caller has already measured
    (for instance once for a whole stream); by default the dimension is
    measured here.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"join kind must be one of {JOIN_KINDS}, not {how!r}")
    overlap = set(dim.columns) & set(fact.columns)
    if overlap:
        raise ValueError(f"both sides have columns {sorted(overlap)}")
    if broadcast is None:
        broadcast = fits_broadcast(dim, broadcast_limit_bytes)
    if broadcast:
        return _broadcast_join(dim, fact, dim_key, fact_key, how)
    return _salted_join(dim, fact, dim_key, fact_key, how, salt_buckets, hot_key_share)


def join_cardinalities(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Row counts of the four join kinds, computed from per-key counts only.

    Neither side is joined row by row: each is reduced to one row per key (on
    the map side first), and the two small count tables are joined.  Null keys
    form their own group on each side and, as in SQL, never match.
    Columns: inner_rows, left_only_rows, right_only_rows, left_rows,
    right_rows, full_rows.
    """
    dc = dim.groupBy(F.col(dim_key).alias("key")).agg(F.count(F.lit(1)).alias("dn"))
    fc = fact.groupBy(F.col(fact_key).alias("key")).agg(F.count(F.lit(1)).alias("fn"))
    both = dc.join(fc, dc["key"] == fc["key"], "full")
    sums = both.agg(
        F.coalesce(F.sum(F.col("dn") * F.col("fn")), F.lit(0)).cast("long").alias("inner_rows"),
        F.coalesce(F.sum(F.when(F.col("fn").isNull(), F.col("dn"))), F.lit(0)).cast("long").alias("left_only_rows"),
        F.coalesce(F.sum(F.when(F.col("dn").isNull(), F.col("fn"))), F.lit(0)).cast("long").alias("right_only_rows"),
    )
    return sums.select(
        "inner_rows",
        "left_only_rows",
        "right_only_rows",
        (F.col("inner_rows") + F.col("left_only_rows")).alias("left_rows"),
        (F.col("inner_rows") + F.col("right_only_rows")).alias("right_rows"),
        (F.col("inner_rows") + F.col("left_only_rows") + F.col("right_only_rows")).alias("full_rows"),
    )


def fact_rows_without_match(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose key no dimension row carries (a left anti join on distinct keys)."""
    dim_keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return fact.join(dim_keys, fact[fact_key] == dim_keys["_k"], "left_anti")


def dim_rows_without_match(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Dimension rows whose key no fact row carries; the fact side is reduced to distinct keys first."""
    fact_keys = fact.select(F.col(fact_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return dim.join(fact_keys, dim[dim_key] == fact_keys["_k"], "left_anti")
