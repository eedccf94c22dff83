"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Candidates come from a forest of prefix tries.  Every document has a path of MinHash
values in each tree, and each tree's paths are sorted once, so that documents that share a
prefix of any length stand together in a run.  Long prefixes are matched first.  The
weakest link that they show tells how far prefixes must be shortened for pairs like it to
meet in some tree with the wanted probability.  Within a run, a sketch of MinHash values
drops pairs that are clearly different.  What remains are small groups of candidates,
whose texts are then compared exactly.

Copies are one class from the start: only one text of each class takes part.  Pairs are
never written out.  A run or group is compared in pieces of bounded size, and each piece
returns one row per document: its number of links and one document that it is linked to.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import (
    checkpointed,
    normalised_words,
    read_corpus,
    sorted_groups,
    with_block_pairs,
)
from recordflow.llm.components import connected_components
from recordflow.llm.hashing import BASE, mix, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# The first prefixes matched are short enough for this share of the pairs at the threshold to meet.
FIRST_RECALL = 0.9
TREES, LEVELS = 16, 6
# MinHash values that are compared within a run, and bytes of a path for each level.
SKETCH = 64
LEVEL_BYTES = 2
SEED = 7
# Documents of a run or group that are compared at once, and the characters of text they may hold.
BLOCK_ROWS = 2048
BLOCK_CHARS = 32_000_000
# Candidate documents are looked up by a broadcast up to this number, and by a shuffle beyond it.
BROADCAST_ROWS = 1_000_000


def trees_needed(similarity: float, recall: float) -> int:
    """Trees for pairs of this similarity to share the first level of one with probability ``recall``."""
    return max(TREES, math.ceil(math.log(1 - recall) / math.log(1 - similarity))) if similarity < 1 else TREES


def prefix_length(similarity: float, recall: float, trees: int = TREES, levels: int = LEVELS) -> int:
    """The longest prefix that pairs of this similarity share in at least one tree with probability ``recall``."""
    length = levels
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of a text's shingles, sorted.

    A text of fewer words is one shingle, one without words has none.
    """
    if not words:
        return np.zeros(0, dtype=np.uint64)
    starts, ends, hashes = word_hashes(words)
    last = min(size, len(words)) - 1
    return np.unique(hashes(starts[: len(starts) - last], ends[last:]))


def minhashes(values: np.ndarray, count: int, seed: int = SEED) -> np.ndarray:
    """The least value of each of ``count`` random orders of the shingles."""
    random = np.random.default_rng(seed)
    flips, factors = random.integers(1, 1 << 63, size=(2, count), dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max)
    for part in np.array_split(values, 1 + len(values) // 4096):
        if len(part):
            least = np.minimum(least, ((part ^ flips[:, None]) * factors[:, None]).min(axis=1))
    return least


def _signatures(docs: DataFrame, size: int, trees: int) -> DataFrame:
    """Per document with words: its class (a hash of all its words), its path in each tree, and the sketch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, paths, sketches = [], [], []
            for text in batch.column(2):
                words = normalised_words(text.as_py())
                if not words:
                    keys.append(None)
                    paths.append(None)
                    sketches.append(None)
                    continue
                values = mix(minhashes(shingles(words, size), trees * LEVELS))
                keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                sketches.append(values[:SKETCH].astype(np.uint8).tobytes())
                levels = values.reshape(trees, LEVELS).astype(">u2")
                paths.append([tree.to_bytes(2) + path.tobytes() for tree, path in enumerate(levels)])
            made = [pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.binary())), pa.array(sketches, pa.binary())]
            names = ["doc_id", "text_key", "copy_key", "paths", "sketch"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names)

    schema = "doc_id long, text_key long, copy_key binary, paths array<binary>, sketch binary"
    return docs.select("doc_id", "text_key", "text").mapInArrow(scan, schema)


def first_linked(alike: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each row's component."""
    first = np.full(len(alike), -1)
    for seed in range(len(alike)):
        if first[seed] >= 0:
            continue
        todo = [seed]
        first[seed] = seed
        while todo:
            new = np.flatnonzero(alike[todo.pop()] & (first < 0))
            first[new] = seed
            todo.extend(new.tolist())
    return first


def _sketch_groups(sketches: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The first member of each row's group, where rows with ``least`` equal bytes are linked, and the equal bytes that linked it."""
    first = np.full(len(sketches), -1)
    equal = np.full(len(sketches), sketches.shape[1])
    left = np.arange(len(sketches))
    todo: list[int] = []
    while len(left):
        if not todo:
            seed, left = left[0], left[1:]
            first[seed] = seed
            todo.append(seed)
        row = todo.pop()
        same = (sketches[left] == sketches[row]).sum(axis=1)
        near = same >= least
        first[left[near]] = first[row]
        equal[left[near]] = same[near]
        todo.extend(left[near].tolist())
        left = left[~near]
    return first, equal


def _sorted_paths(classes: DataFrame) -> DataFrame:
    """The forest: every document's path in every tree, all in one order (``path, node, sketch``).

    Paths are dealt out in ranges, so one that very many documents share is spread over tasks.
    """
    rows = classes.select(F.explode("paths").alias("path"), "node", "sketch")
    return checkpointed(rows.repartitionByRange("path", "node").sortWithinPartitions("path", "node"))


def _prefix_links(forest: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Links between documents that share ``depth`` levels of a tree and may be similar: ``a, b, equal``.

    There is at most one for each document and tree; ``equal`` is the share of equal sketch
    values.  Pieces of a long run cannot see each other; all of their documents are linked
    through a node that stands for the prefix, with a null share.
    """
    least = int(SKETCH * similarity - 5 * (SKETCH * similarity * (1 - similarity)) ** 0.5)
    rows = forest.select(F.substring("path", 1, 2 + LEVEL_BYTES * depth).alias("prefix"), "node", "sketch")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        begins = True  # the held piece may go on from another task or an earlier piece
        for piece in sorted_groups(batches, 1, BLOCK_ROWS):
            if held is not None:
                goes_on = piece["prefix"][0] == held["prefix"][0]
                yield from links(held, begins or goes_on)
                begins = goes_on
            held = piece
        if held is not None:
            yield from links(held, True)

    def links(piece: pa.Table, is_part: bool) -> Iterator[pa.RecordBatch]:
        nodes = piece["node"].to_numpy()
        if is_part:  # such nodes are below all document ids
            number = int.from_bytes(hashlib.blake2b(piece["prefix"][0].as_py(), digest_size=8).digest(), signed=True)
            to, equal = np.full(len(nodes), (number >> 2) - (3 << 61)), np.full(len(nodes), np.nan)
        elif len(nodes) > 1:
            sketches = np.frombuffer(b"".join(piece["sketch"].to_pylist()), dtype=np.uint8).reshape(len(nodes), -1)
            first, same = _sketch_groups(sketches, least)
            moved = first != np.arange(len(first))
            nodes, to, equal = nodes[moved], nodes[first[moved]], same[moved] / SKETCH
        else:
            return
        if len(nodes):
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(to), pa.array(equal, from_pandas=True)], ["a", "b", "equal"])

    return rows.mapInArrow(scan, "a long, b long, equal double")


def _candidates(classes: DataFrame, similarity: float, recall: float, trees: int) -> DataFrame:
    """Links between documents that may be similar: ``a, b``.

    Prefixes are shortened until pairs as weak as the weakest link found, or as the
    threshold if that is higher, meet with probability ``recall``.  Runs of shorter prefixes
    hold those of longer ones, so the last links hold all earlier ones.
    """
    forest = _sorted_paths(classes)
    depth = prefix_length(similarity, FIRST_RECALL, trees)
    while True:
        links = checkpointed(_prefix_links(forest, depth, similarity))
        weakest = links.agg(F.min("equal")).first()[0]
        needed = prefix_length(max(similarity, weakest or 0), recall, trees)
        if needed >= depth:
            return links.select("a", "b")
        depth = needed


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the pairwise intersections of sets of distinct numbers."""
    values, where, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen > 1
    column = (np.cumsum(shared) - 1)[where]
    rows, column = rows[shared[where]], column[shared[where]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [start, start + columns])
        part = np.zeros((len(sets), min(columns, int(shared.sum()) - start)), dtype=np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common


def _verified(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Exact links within groups of candidates (``group, node, text``).

    Returns one row per document and piece of its group: ``node, links, other``, where
    ``other`` is one document of the piece that it is linked to, directly or not.
    """
    sizes = texts.groupBy("group").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS), F.lit(1)
        ).alias("blocks"),
        F.count("*").alias("members"),
    )
    sizes = sizes.where("members > 1").withColumnRenamed("group", "g")
    rows = with_block_pairs(texts.join(sizes, F.col("group") == F.col("g")), "node", "blocks")
    rows = rows.select("group", "i", "j", "block", "node", "text")
    rows = rows.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in sorted_groups(batches, 3, 1 << 62):
            nodes = piece["node"].to_numpy()
            sets = [shingles(normalised_words(t.as_py()), size) for t in piece["text"]]
            sizes = np.array([len(s) for s in sets])
            common = overlaps(sets)
            alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
            np.fill_diagonal(alike, False)
            if piece["i"][0] != piece["j"][0]:  # pairs within a block are counted where it meets itself
                block = piece["block"].to_numpy()
                alike &= block[:, None] != block[None, :]
            first = first_linked(alike)
            made = [pa.array(nodes), pa.array(alike.sum(axis=1).astype(np.int64)), pa.array(nodes[first])]
            yield pa.RecordBatch.from_arrays(made, ["node", "links", "other"])

    return rows.mapInArrow(scan, "node long, links long, other long")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, recall: float = RECALL
) -> DataFrame:
    """Classes of near-duplicates among ``docs`` (``doc_id`` integer, ``text``; more columns are ignored).

    Two documents are linked when the Jaccard similarity of their sets of lower-case word
    shingles is at least ``similarity``; a text with fewer words is one shingle.  Returns
    one row per document: ``doc_id, class_id`` (the smallest id that it reaches by links or
    copies), ``n_copies`` (other documents with the same words) and ``n_links`` (other
    texts linked to its text, copies counted once).  Documents without words, null texts
    among them, are classes of their own.  Texts that share an id count as one document.
    A row without id gets a null class and no links.
    """
    return _text_classes(docs, similarity, shingle_words, recall).drop("text_key")


def _text_classes(docs: DataFrame, similarity: float, shingle_words: int, recall: float) -> DataFrame:
    """The classes of near-duplicates, with ``text_key`` to tell apart texts that share an id."""
    trees = trees_needed(similarity, recall)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text")
    )
    signed = checkpointed(_signatures(rows, shingle_words, trees))
    classes = checkpointed(
        signed.where("copy_key is not null and doc_id is not null")
        .groupBy("copy_key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch"))
    )
    groups = connected_components(_candidates(classes, similarity, recall, trees))
    groups = checkpointed(groups.where(F.col("node") > -(1 << 61)).withColumnRenamed("component", "group"))
    wanted = F.broadcast(groups) if groups.count() <= BROADCAST_ROWS else groups
    texts = rows.join(wanted, F.col("doc_id") == F.col("node")).select("group", "node", "text")
    found = checkpointed(_verified(texts, shingle_words, similarity))
    joined = connected_components(found.where("links > 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
    linked = joined.join(links, "node").withColumnRenamed("node", "n")
    known = classes.select("copy_key", "node", "copies").join(linked, F.col("node") == F.col("n"), "left")
    known = known.select("copy_key", F.coalesce("component", "node").alias("class_id"), "copies", "links")
    return signed.select("doc_id", "text_key", "copy_key").join(known, "copy_key", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce(F.col("copies") - 1, F.lit(0))).otherwise(0).cast("long").alias("n_copies"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id, with all its columns.

    Of several texts that share an id, only those that repeat another document go.
    """
    classes = _text_classes(docs, similarity, SHINGLE_WORDS, RECALL)
    dropped = checkpointed(classes.where("doc_id != class_id").select("doc_id", "text_key").distinct())
    dropped = F.broadcast(dropped) if dropped.count() <= BROADCAST_ROWS else dropped
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_key"])
    return docs.join(dropped, same, "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of a corpus folder."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
