"""Scoring documents by a stupid-backoff language model of the corpus itself.

The chance of a word after the words before it is the count of them all together over the
count of the words before, or a fixed factor times the chance after one word less where
the longer run is not known.  A document's own words are left out of the counts, so that
it is judged by the others.

Documents are packed into chunks.  Each chunk counts its different n-grams, the counts are
added up over all chunks, and the sums go back to the chunks.  However common an n-gram is,
a chunk gives one count of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, normalised_words, read_corpus
from recordflow.llm.hashing import word_hashes
from recordflow.session import session_settings

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 6_000_000
# About how many n-grams are added up in one group at most, counted once for each chunk that has them.
PART_NGRAMS = 3_000_000
# Turns in which the n-grams are added up; more turns need less disk and more time.
TURNS = 3


def _pack(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _packed(docs: DataFrame) -> DataFrame:
    """Documents in chunks: ``chunk, doc_ids, texts`` (compressed word lists), ``words``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        texts: list[bytes] = []
        size = words = 0

        def chunk() -> pa.RecordBatch:
            columns = [[(task << 32) + number], [ids], [_pack(b"\n".join(texts))], [words]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int64()]
            names = ["chunk", "doc_ids", "texts", "words"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = normalised_words(text.as_py())
                ids.append(doc_id)
                texts.append(b" ".join(found))
                size += len(texts[-1]) + 1
                words += len(found)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    ids, texts, size, words, number = [], [], 0, 0, number + 1
        if ids:
            yield chunk()

    return docs.mapInArrow(pack, "chunk long, doc_ids array<long>, texts binary, words long")


def _ngrams(packed: bytes, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each word of a chunk its document, and the hashes of the n-grams that end there by length (0: none)."""
    texts = _unpack(packed).split(b"\n")
    lengths = np.array([t.count(b" ") + 1 if t else 0 for t in texts])
    words = b" ".join(t for t in texts if t)
    doc = np.repeat(np.arange(len(texts)), lengths)
    if not len(doc):
        return doc, [np.zeros(0, dtype=np.uint64)] * order
    starts, ends, hashes = word_hashes([words])
    place = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = []
    for n in range(1, order + 1):
        values = np.zeros(len(doc), dtype=np.uint64)
        inside = place >= n - 1
        values[inside] = hashes(starts[np.flatnonzero(inside) - n + 1], ends[inside])
        found.append(values)
    return doc, found


def _part(ngrams: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hashes each n-gram lies in."""
    return (ngrams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _ngram_counts(chunks: DataFrame, order: int, turn: range, parts: int) -> DataFrame:
    """How often each chunk has each of its n-grams in the parts of ``turn``, sorted: ``part, chunk, ngrams, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.concatenate(_ngrams(texts.as_py(), order)[1])
                part = _part(found, parts)
                inside = (found != 0) & (part >= turn.start) & (part < turn.stop)
                values, counts = np.unique(found[inside], return_counts=True)
                cuts = pa.array(np.searchsorted(_part(values, parts), np.arange(turn.start, turn.stop + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(c, k)) for c, k in ((values.view(np.int64), pa.int64()), (counts, pa.int32()))]
                columns = [pa.array(turn, pa.int64()), pa.array(np.full(len(turn), chunk), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["part", "chunk", "ngrams", "n"])

    rows = chunks.select("chunk", "texts").mapInArrow(count, "part long, chunk long, ngrams array<long>, n array<int>")
    return rows.where(F.size("n") > 0)


def _add_up(rows: pa.Table) -> pa.Table:
    """The counts of a part's n-grams over all chunks, for each chunk in the order of its own n-grams."""
    ngrams = np.concatenate([c.flatten().to_numpy() for c in rows["ngrams"].chunks])
    counts = np.concatenate([c.flatten().to_numpy() for c in rows["n"].chunks])
    _, where = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(where, weights=counts).astype(np.int64)[where]
    ends = np.cumsum(pc.list_value_length(rows["n"]).to_numpy())
    packed = [_pack(t.tobytes()) for t in np.split(totals, ends[:-1])]
    return pa.table({"part": rows["part"], "chunk": rows["chunk"], "totals": pa.array(packed, pa.binary())})


def _totals(chunks: DataFrame, order: int, ngrams: int) -> DataFrame:
    """For each chunk the counts of its n-grams in all chunks: ``part, chunk, totals``.

    N-grams are dealt to parts by ranges of their hashes, and the parts are added up in
    ``TURNS`` turns.  The shuffle files of a turn go before the next one starts.
    """
    size = ngrams // (TURNS * PART_NGRAMS) + 1
    turns = []
    with session_settings(chunks.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        for first in range(0, TURNS * size, size):
            counts = _ngram_counts(chunks, order, range(first, first + size), TURNS * size)
            added = counts.groupBy("part").applyInArrow(_add_up, "part long, chunk long, totals binary")
            turns.append(checkpointed(added))
    return reduce(DataFrame.unionByName, turns)


def _score(doc: np.ndarray, found: list[np.ndarray], others: list[np.ndarray], all_words: int, backoff: float) -> np.ndarray:
    """log10 of the model's score of each word, from the counts of its n-grams in other documents."""
    floor = 1 / max(all_words, 1)
    score = np.log10(np.maximum(others[0] * floor, floor))  # a word of no other document counts as seen once
    for n in range(2, len(found) + 1):
        # The context of an n-gram is the shorter one that ends a word before.
        context = np.concatenate([[0], others[n - 2][:-1]])
        seen = (found[n - 1] != 0) & (others[n - 1] > 0) & (context > 0)
        longer = np.log10(np.where(seen, others[n - 1], 1) / np.where(seen, context, 1))
        score = np.where(seen, longer, np.where(found[n - 1] != 0, score + np.log10(backoff), score))
    return score


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """How likely every text of ``docs`` is under the n-grams of all other documents.

    Reads ``doc_id`` (integer) and ``text``; more columns are ignored.  Returns one row per
    document: ``doc_id, n_words, log_score`` (sum of log10 scores of its lower-case words)
    and ``word_score`` (their mean).  Texts without words, null ones among them, have 0
    words, a sum of 0 and a null mean.  Copies of a document count as other documents.
    """
    chunks = checkpointed(_packed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))))
    all_words = chunks.agg(F.sum("words")).first()[0] or 0
    totals = _totals(chunks, order, all_words * order)

    def score(packed: pa.Table, totals: pa.Table) -> pa.Table:
        ids = packed["doc_ids"][0].as_py()
        doc, found = _ngrams(packed["texts"][0].as_py(), order)
        values, where, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        in_order = totals.sort_by("part")["totals"].to_pylist()
        counts[values != 0] = np.frombuffer(b"".join(map(_unpack, in_order)), dtype=np.int64)
        # Leave out what the document itself has.
        _, same, own = np.unique(where * len(ids) + np.tile(doc, order), return_inverse=True, return_counts=True)
        others = np.split(counts[where] - own[same], order)
        words = np.bincount(doc, minlength=len(ids))
        sums = np.bincount(doc, weights=_score(doc, found, others, all_words, backoff), minlength=len(ids))
        means = np.where(words > 0, sums / np.maximum(words, 1), np.nan)
        made = [pa.array(ids, pa.int64()), pa.array(words, pa.int64()), pa.array(sums, pa.float64()), pa.array(means, pa.float64(), from_pandas=True)]
        return pa.Table.from_arrays(made, ["doc_id", "n_words", "log_score", "word_score"])

    packed = chunks.select("chunk", "doc_ids", "texts").groupBy("chunk")
    return packed.cogroup(totals.groupBy("chunk")).applyInArrow(score, "doc_id long, n_words long, log_score double, word_score double")


def backoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document of a corpus folder."""
    return backoff_scores(read_corpus(spark, data_dir, "documents"))
