"""Whole-input aggregates and the rows screened against them.

Each task keeps partial sums and a count, and the final step divides once, so the
result is the true mean at any partitioning, never a mean of partial means.  A whole-input value is handed
to every row as an uncorrelated scalar subquery: it is computed once and its
single value is inlined into the filter or projection, so the screened table
is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, fits_broadcast


# Bits after the binary point in the second and third part of a number; the first is whole.
MIDDLE_BITS, LOW_BITS = 40, 60
# Sizes between which a number's digits all lie in the three parts.
SMALLEST_EXACT, LARGEST_EXACT = 2.0**-47, 2.0**62


def global_mean(df: DataFrame, col: str = "price") -> DataFrame:
    """One row: ``mean_<col>`` (null when there are no rows) and ``<col>_rows``.

    Floating-point sums depend on the order of the rows.  Here every number is cut into
    three whole numbers (its whole part, and two parts of its fraction), whose sums are
    exact.  So the mean is the same at any partitioning, and equal numbers have themselves as
    their mean.  Numbers below 1e-14 or above 4e18 in size are added up as they come.
    """
    value = F.col(col).cast("double")
    exact = (value == 0) | F.abs(value).between(SMALLEST_EXACT, LARGEST_EXACT)
    inside = F.when(exact, value)
    whole = inside.cast("long")
    fraction = (inside - whole) * 2.0**MIDDLE_BITS
    middle = fraction.cast("long")
    low = ((fraction - middle) * 2.0**LOW_BITS).cast("long")
    sums = df.agg(
        *[F.coalesce(F.sum(p.cast("decimal(19,0)")), F.lit(0)).alias(n) for p, n in ((whole, "_a"), (middle, "_b"), (low, "_c"))],
        F.sum(F.when(~exact, value)).alias("_others"),
        F.count(value).alias(f"{col}_rows"),
    ).withColumn("_n", F.expr(f"nullif({col}_rows, 0)"))
    # Long division: what one part leaves over is carried to the next.
    halves = sums.withColumn("_b", F.expr(f"_b + (_a % _n) * {1 << MIDDLE_BITS}"))
    parts = halves.withColumn("_c", F.expr(f"_c + (_b % _n) * {1 << LOW_BITS}"))
    below = F.expr("_b div _n") * 2.0**-MIDDLE_BITS + F.expr("_c div _n") * 2.0 ** -(MIDDLE_BITS + LOW_BITS)
    mean = F.expr("_a div _n") + below + F.coalesce(F.col("_others") / F.col("_n"), F.lit(0.0))
    return parts.select(mean.alias(f"mean_{col}"), f"{col}_rows")


def mean_value(df: DataFrame, col: str = "price"):
    """The mean of ``col`` (see :func:`global_mean`) as a scalar-subquery column, evaluated once per query."""
    return global_mean(df, col).select(f"mean_{col}").scalar()


def with_scalar(df: DataFrame, name: str, value) -> DataFrame:
    """Attach one whole-input value to every row."""
    return df.withColumn(name, value)


def at_or_above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows whose ``col`` is at or above ``threshold`` (a NaN value never qualifies)."""
    return df.where((F.col(col) >= threshold) & ~F.isnan(F.col(col)))


def at_or_above_group_mean(df: DataFrame, group: str, col: str, mean_name: str,
                           broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Rows at or above the mean of ``col`` within their ``group`` (null groups included).

    The per-group means are a grouped aggregate (partial sums on the map side,
    one row per group after the shuffle), joined back to the rows.  They are
    measured first and broadcast when small, so the rows are not shuffled;
    otherwise adaptive execution splits a hot group's rows across tasks.  A window
    ``avg over (partition by group)`` would instead send every row of a hot
    group to a single task.
    """
    means = df.groupBy(F.col(group).alias("_g")).agg(F.avg(F.col(col)).alias(mean_name))
    if fits_broadcast(means, broadcast_limit_bytes):
        means = F.broadcast(means)
    joined = df.join(means, df[group].eqNullSafe(means["_g"]))
    return joined.where(F.col(col) >= F.col(mean_name)).drop("_g")
