"""Mixing sources of documents to target weights.

Every source gets a budget of words.  Its documents are ordered by a random
key that depends only on the document, and the mix takes them in that order
until the budget is met, starting over (a new epoch) when a source is smaller
than its budget.  The order is never materialised: word counts are summed by
source and key range, running sums over those few ranges find the range that
holds the cut, and only that range is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, read_corpus

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 20240229
ROWS_PER_RANGE = 4096
# The cuts are sent to every task up to this number of sources, and joined by a shuffle beyond it.
BROADCAST_SOURCES = 100_000


def word_count(text: F.Column) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: F.Column) -> F.Column:
    """A text that is never null and sorts like ``source`` by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def mixing_key(doc_id: F.Column, seed: int = SEED) -> F.Column:
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source_key``, ``source_size``).

    The words of all sources are shared out by weight (the weights repeat over the
    sources in order).  No source gets more than ``max_epochs`` times its size; what
    it cannot take goes to the others by weight.  That is the level ``x`` at which
    the sum of ``min(max_epochs * size, x * weight)`` meets the total: with the
    sources sorted by size over weight, those before some point are full and the
    rest share what remains.  The windows run over one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    sources = totals.withColumn("weight", F.element_at(cycle, (number % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    sources = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    sources = sources.withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return sources.select("source_key", "source_size", target.alias("target"))


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        source_key(F.col("source")).alias("source_key"),
        mixing_key(F.col("doc_id"), seed).alias("mixing_key"),
        F.col("doc_id"),
        word_count(F.col("text")).alias("size"),
    )


def _cuts(sizes: DataFrame, bits: int, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Per source: size, target, whole epochs, and the last key of the part epoch."""
    ranged = sizes.withColumn("key_range", F.shiftright("mixing_key", 64 - bits) if bits else F.lit(0).cast("long"))
    ranges = ranged.groupBy("source_key", "key_range").agg(F.sum("size").alias("range_size"))
    totals = ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    in_order = Window.partitionBy("source_key").orderBy("key_range")
    running = ranges.withColumn("range_before", F.sum("range_size").over(in_order) - F.col("range_size"))
    holding = (
        running.join(targets, "source_key")
        .where((F.col("range_before") < F.col("rest")) & (F.col("range_before") + F.col("range_size") >= F.col("rest")))
        .select("source_key", "key_range", "range_before", "rest")
    )
    by_key = Window.partitionBy("source_key").orderBy("mixing_key", "doc_id", "size")
    before = F.col("range_before") + F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = (
        ranged.join(holding, ["source_key", "key_range"])
        .withColumn("before", before)
        .groupBy("source_key", "key_range")
        # A document is taken when that brings the source nearer to its target.
        .agg(F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("mixing_key"))).alias("last_key"))
    )
    start = F.shiftleft("key_range", 64 - bits) if bits else F.lit(-(1 << 63))
    cut = last.select("source_key", F.coalesce("last_key", start - F.when(start > -(1 << 63), 1).otherwise(0)).alias("last_key"))
    return targets.join(cut, "source_key", "left").select("source_key", "source_size", "target", "epochs", "last_key")


def mix_plan(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes (``source_key, mixing_key, doc_id, size``) and the cut of every source."""
    sizes = checkpointed(_sizes(docs, seed))
    bits = max(0, math.ceil(math.log2(max(1, sizes.count()) / ROWS_PER_RANGE)))
    cuts = checkpointed(_cuts(sizes, bits, weights, max_epochs))
    return sizes, F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts


def _repeats() -> F.Column:
    return (F.col("epochs") + F.when(F.col("mixing_key") <= F.col("last_key"), 1).otherwise(0)).cast("long")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes every document of ``docs`` (``doc_id, text, source``; more columns are ignored).

    Returns one row per document: ``doc_id, size, source_size, target, repeats,
    taken`` (``taken`` is ``repeats * size``).  A null or blank text has size 0; a
    null source is a source of its own, last in order; rows that repeat a
    document id are taken or left together.  The mix of a source misses its target
    by half a document at most.  An empty table gives an empty result.
    """
    sizes, cuts = mix_plan(docs, weights, max_epochs, seed)
    return sizes.join(cuts, "source_key").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        _repeats().alias("repeats"),
        (_repeats() * F.col("size")).alias("taken"),
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """The documents of the mix with all their columns and ``repeats``, the number of times to train on each.

    The cut of a source is a key, so the texts are filtered where they lie, without a shuffle.
    """
    _, cuts = mix_plan(docs, weights, max_epochs, seed)
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        source_key(F.col("source")).alias("source_key"),
        mixing_key(F.col("doc_id"), seed).alias("mixing_key"),
    )
    taken = keyed.join(cuts, "source_key").withColumn("repeats", _repeats()).where("repeats > 0")
    return taken.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "repeats"], "repeats")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the default mix takes of every document of a corpus folder."""
    mixed = mix_sources(read_corpus(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats")
