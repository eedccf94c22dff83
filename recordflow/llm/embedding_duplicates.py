"""Near-duplicate embeddings: a subspace pigeonhole join on cosine similarity.

Vectors of length one have a cosine of at least ``c`` exactly when their squared distance
is at most ``2 - 2c``.  A fixed random rotation spreads every difference evenly over the
dimensions, which are then split into blocks.  If two vectors are that close, at least
one block holds no more than its share of the squared distance.  So each block is joined
by range under its share, and the pairs found by any block are verified in full, in
double precision.  No pair can be missed.

The vectors are dealt into groups of bounded size, and one task joins two groups.  Pairs
are never written out: a task returns the number of links and one linked vector for each
of its vectors.  Equal vectors take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, read_corpus, sorted_groups, with_block_pairs
from recordflow.llm.components import connected_components

COSINE = 0.95
SUBSPACE_DIMENSIONS = 16
SEED = 11
# Vectors in each of the two groups that one task joins.
BLOCK_ROWS = 4096
# Pairs verified at once.
PAIRS = 1 << 16


def rotation(dimensions: int, seed: int = SEED) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float, width: int = SUBSPACE_DIMENSIONS) -> np.ndarray:
    """Which rows of two sets of unit vectors have at least this cosine, as a matrix."""
    turn = rotation(left.shape[1])
    a, b = (left @ turn).astype(np.float32), (right @ turn).astype(np.float32)
    found = np.zeros((len(left), len(right)), dtype=bool)
    for start in range(0, left.shape[1], width):
        x, y = a[:, start : start + width], b[:, start : start + width]
        share = (2 - 2 * cosine) * x.shape[1] / left.shape[1] + 1e-5  # room for single precision
        # |x - y|^2 <= share, written as x.y >= (|x|^2 + |y|^2 - share) / 2
        found |= x @ y.T >= ((x * x).sum(axis=1)[:, None] + ((y * y).sum(axis=1) - share)[None, :]) / 2
    rows, columns = np.nonzero(found)
    for k in range(0, len(rows), PAIRS):
        i, j = rows[k : k + PAIRS], columns[k : k + PAIRS]
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
    return found


def spanning_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each row's component, for links ``a[k] - b[k]`` between rows 0 to ``size - 1``."""
    label = np.arange(size)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _links(vectors: DataFrame, cosine: float, width: int) -> DataFrame:
    """Per vector and comparison: ``node, links`` (copies of linked vectors counted) and ``other``, one in reach."""
    sizes = vectors.groupBy("dimensions").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    rows = with_block_pairs(vectors.join(sizes, "dimensions"), "node", "blocks")
    rows = rows.select("dimensions", "i", "j", "block", "node", "copies", "embedding")
    rows = rows.repartition("dimensions", "i", "j").sortWithinPartitions("dimensions", "i", "j")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in sorted_groups(batches, 3, 1 << 62):
            nodes, copies, block = (piece[c].to_numpy() for c in ("node", "copies", "block"))
            unit = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in piece["embedding"].chunks])
            unit = unit.reshape(len(nodes), -1).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)  # so that squares stay finite
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            i, j = piece["i"][0].as_py(), piece["j"][0].as_py()
            first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
            for k in range(0, len(first), 1024):
                part = first[k : k + 1024]
                rows, columns = np.nonzero(close_pairs(unit[part], unit[second], cosine, width))
                a, b = part[rows], second[columns]
                if i == j:
                    a, b = a[a != b], b[a != b]
                if not len(a):
                    continue
                links = np.bincount(a, weights=copies[b], minlength=len(nodes))
                if i != j:
                    links += np.bincount(b, weights=copies[a], minlength=len(nodes))
                label = spanning_labels(a, b, len(nodes))
                kept = np.union1d(a, b)
                made = [pa.array(nodes[kept]), pa.array(links[kept].astype(np.int64)), pa.array(nodes[label[kept]])]
                yield pa.RecordBatch.from_arrays(made, ["node", "links", "other"])

    return rows.mapInArrow(scan, "node long, links long, other long")


def _is_comparable(embedding: F.Column) -> F.Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def embedding_classes(
    vectors: DataFrame, cosine: float = COSINE, subspace_dimensions: int = SUBSPACE_DIMENSIONS
) -> DataFrame:
    """Near-equal vectors among ``vectors`` (``vec_id`` integer, ``embedding``; more columns are ignored).

    Two vectors are linked when they have the same length and their cosine is at least
    ``cosine``.  Returns one row per vector: ``vec_id, n_links`` (other vectors linked to
    it), ``component_id`` (smallest id that it reaches by links) and ``kept`` (whether that
    is its own).  Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing.  Rows that repeat an id count as one vector's copies.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(_is_comparable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    classes = checkpointed(
        rows.where("embedding is not null and vec_id is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dimensions", F.size("embedding"))
    )
    found = checkpointed(_links(classes, cosine, subspace_dimensions))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = joined.join(links, "node").withColumnRenamed("node", "n")
    known = classes.join(linked, F.col("node") == F.col("n"), "left").select(
        "embedding",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every vector of a corpus folder."""
    return embedding_classes(read_corpus(spark, data_dir, "embeddings"))
