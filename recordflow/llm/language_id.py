"""Language identification by prediction by partial matching (PPM).

Each language has a variable-order model of bytes: how often each byte followed each
context of up to four bytes in labelled text.  A byte that a context has not seen is
coded by an escape to the next shorter context, down to equal odds for all bytes.  The
counts are frozen after training, so every context's code lengths are known in
advance, and a text's language is the one whose model codes it in the fewest bits.

The contexts of all languages share one tree.  Scoring walks it for many positions at
once: from the latest byte back, until the tree has no deeper context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import keep_texts, read_corpus

UNKNOWN = "und"
ORDER = 4
# Bound of the training sample: so many bytes of text for each language at most (and always one text).
BYTES_PER_LANGUAGE = 400_000
# A context is kept when it covers at least this share of some language's training positions, so
# models stay small, and no language loses contexts to others.
LEAST_SHARE = 1 / 1500
# The score is the odds of the best language after reading so many bytes of the text's average evidence.
EVIDENCE_BYTES = 40
POSITIONS = 1 << 18


@dataclass
class ByteModels:
    """Frozen code lengths of several languages over one shared context tree."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol
    size: int  # number of symbols
    child: np.ndarray  # (context, older symbol) -> context, both times ``size``; a stopped context leads to itself
    bits: np.ndarray  # (context, symbol) -> code length for each language

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's model needs for each text, as (text, language)."""
        # Every text starts as if after line breaks.
        gap = b"\n" * ORDER
        data = self.symbols[np.frombuffer(gap + gap.join(texts), dtype=np.uint8)]
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(lengths + ORDER)
        starts = ends - lengths
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(ORDER, len(data), POSITIONS):
            b = min(a + POSITIONS, len(data))
            running = np.zeros((b - a + 1, len(self.languages)))
            np.cumsum(self.bits[self._contexts(data, a, b) + data[a:b]], axis=0, dtype=np.float64, out=running[1:])
            total += running[np.clip(ends, a, b) - a] - running[np.clip(starts, a, b) - a]
        return total

    def _contexts(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """The deepest context before each position, times the number of symbols."""
        context = np.zeros(end - start, dtype=np.int32)
        for back in range(1, ORDER + 1):
            context = self.child[context + data[start - back : end - back]]
        return context % len(self.bits)


def train_models(samples: dict[str, list[bytes]], least_share: float = LEAST_SHARE) -> ByteModels:
    """Fit the models to sample texts by language."""
    languages = sorted(samples)
    gap = b"\n" * ORDER
    texts = [np.frombuffer(gap + gap.join(samples[lang]), dtype=np.uint8) for lang in languages]
    known = np.unique(np.concatenate([*texts, np.frombuffer(gap, dtype=np.uint8)]))
    symbols = np.full(256, len(known), dtype=np.int32)
    symbols[known] = np.arange(len(known))
    size = len(known) + 1  # the last symbol stands for all bytes not seen
    data = [symbols[t] for t in texts]

    # Grow the tree one order at a time from the contexts that are frequent enough.
    lengths = np.array([len(d) - ORDER for d in data])
    least = np.maximum(2.0, least_share * lengths)
    language = np.repeat(np.arange(len(data)), lengths)
    now = np.concatenate([d[ORDER:] for d in data])
    context = np.zeros(len(now), dtype=np.int64)  # the deepest context so far of each position
    open_ = np.ones(len(now), dtype=bool)
    parents, edges = [np.array([0])], [np.array([0])]
    count = 1
    for back in range(1, ORDER + 1):
        older = np.concatenate([d[ORDER - back : len(d) - back] for d in data])
        keys, where = np.unique(context[open_] * size + older[open_], return_inverse=True)
        seen = np.bincount(where * len(data) + language[open_], minlength=len(keys) * len(data))
        kept = (seen.reshape(-1, len(data)) >= least).any(axis=1)
        number = np.where(kept, count + np.cumsum(kept) - 1, -1)
        parents.append(keys[kept] // size)
        edges.append(keys[kept] % size)
        found = number[where]
        places = np.flatnonzero(open_)
        context[places[found >= 0]] = found[found >= 0]
        open_[places[found < 0]] = False
        count += int(kept.sum())
    parent, edge = np.concatenate(parents), np.concatenate(edges)

    # The second half of the table holds every context as a stopped one, which no older byte moves on.
    child = np.repeat((np.arange(2 * count) % count + count) * size, size).reshape(2 * count, size)
    child[parent[1:], edge[1:]] = np.arange(1, count) * size

    # Counts of the next symbol, summed up from the deepest contexts to the root.
    seen = np.zeros((count, size, len(languages)))
    at = 0
    for k, d in enumerate(data):
        n = len(d) - ORDER
        seen[:, :, k] = np.bincount(context[at : at + n] * size + now[at : at + n], minlength=count * size).reshape(count, size)
        at += n
    depth_starts = np.cumsum([len(p) for p in parents])
    for first, last in reversed(list(zip(depth_starts[:-1], depth_starts[1:], strict=True))):
        np.add.at(seen, parent[first:last], seen[first:last])

    even = np.full((size, 1), 1 / 256)
    even[-1] = (257 - size) / 256
    odds = np.empty_like(seen)
    odds[0] = _escape(seen[0], np.broadcast_to(even, seen[0].shape))
    for first, last in zip(depth_starts[:-1], depth_starts[1:], strict=True):
        odds[first:last] = _escape(seen[first:last], odds[parent[first:last]])
    odds[:, -1] /= max(1, 257 - size)
    with np.errstate(divide="ignore"):
        bits = np.minimum(-np.log2(odds), 64).astype(np.float32)
    return ByteModels(languages, symbols, size, child.astype(np.int32).ravel(), bits.reshape(count * size, len(languages)))


def _escape(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Odds of the next symbol: by its count if seen, else by the shorter context's odds among the unseen.

    The chance of an escape is the number of different symbols seen over that number
    plus all occurrences.
    """
    kinds = (seen > 0).sum(axis=-2, keepdims=True)
    all_ = seen.sum(axis=-2, keepdims=True)
    unseen = np.where(seen > 0, 0.0, shorter)
    left = unseen.sum(axis=-2, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(all_ + kinds, 1), 0.0)
    escape = np.where(all_ == 0, 1.0, escape)
    return np.where(seen > 0, (1 - escape) * seen / np.maximum(all_, 1), escape * unseen / np.where(left > 0, left, 1))


def training_sample(labelled: DataFrame, bytes_per_language: int = BYTES_PER_LANGUAGE) -> dict[str, list[bytes]]:
    """Distinct texts by language, at most about ``bytes_per_language`` each, from ``lang, text``.

    The choice depends on the texts alone, so reruns agree.
    """
    labelled = labelled.where("lang is not null and text is not null and text != ''")
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text").alias("h"))
    totals = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"), F.min("h").alias("first"))
    chosen = []
    for row in totals.collect():
        # Twice the share that is needed, as copies are dropped and texts differ in length; the first text always.
        share = min(1.0, 2 * bytes_per_language / row["bytes"])
        top = row["first"] if share * row["bytes"] < 1 else max(row["first"], int(-(2**63) + share * (2**64 - 1)) - 1)
        chosen.append((F.col("lang") == row["lang"]) & (F.col("h") <= F.lit(top if share < 1 else 2**63 - 1)))
    if not chosen:
        return {}
    condition = chosen[0]
    for c in chosen[1:]:
        condition = condition | c
    samples: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for row in labelled.where(condition).dropDuplicates(["lang", "h"]).orderBy("lang", "h").toLocalIterator():
        if sizes.get(row["lang"], 0) < bytes_per_language:
            text = row["text"].encode("utf-8", "surrogatepass")[:bytes_per_language]
            samples.setdefault(row["lang"], []).append(text)
            sizes[row["lang"]] = sizes.get(row["lang"], 0) + len(text)
    return samples


def identify_languages(docs: DataFrame, models: ByteModels | None) -> DataFrame:
    """The language of every whole text of ``docs`` (``doc_id, text``; more columns are ignored).

    Returns ``doc_id, lang_pred, score, bits_per_byte``, one row per document.  A null
    text, or one without letters, is ``und`` with score 0 and null bits; so is every text
    when there are no models.  Ties go to the language that sorts first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.when(letters, F.col("text")).alias("text"))
    if models is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rates = [], [], []
            for texts in _portions(batch.column(1)):
                for name, score, rate in _decide(models, texts):
                    names.append(name)
                    scores.append(score)
                    rates.append(rate)
            made = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "lang_pred", "score", "bits_per_byte"])

    return rows.mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double, bits_per_byte double")


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about a million bytes; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        text = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if held and size + len(text) > 4 * POSITIONS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _decide(models: ByteModels, texts: list[bytes]) -> Iterator[tuple[str, float, float | None]]:
    lengths = np.array([len(t) for t in texts])
    rates = models.code_lengths(texts) / np.maximum(lengths, 1)[:, None]
    best = rates.argmin(axis=1)
    least = rates.min(axis=1)
    odds = np.exp2(-(rates - least[:, None]) * np.minimum(lengths, EVIDENCE_BYTES)[:, None])
    for k, (n, b) in enumerate(zip(lengths, best, strict=True)):
        if n:
            yield models.languages[b], float(1 / odds[k].sum()), float(least[k])
        else:
            yield UNKNOWN, 0.0, None


def keep_known_languages(docs: DataFrame, models: ByteModels | None) -> DataFrame:
    """The documents written in a language of the models, with all their columns.

    A text goes when it is null or has no letters, or when even the best model needs as
    many bits as its bytes have, so that no language explains it.  Without models only the
    first rule holds.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    if models is None:
        return docs

    def make_test() -> Callable[[list[str | None]], list[bool]]:
        def test(texts: list[str | None]) -> list[bool]:
            portions = _portions(pa.array(texts, pa.string()))
            return [rate is not None and rate < 8 for part in portions for _, _, rate in _decide(models, part)]

        return test

    return keep_texts(docs, make_test)


def held_out(doc_id: F.Column) -> F.Column:
    """One document in four, by a checksum of its id, is never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_language_models(docs: DataFrame, bytes_per_language: int = BYTES_PER_LANGUAGE) -> ByteModels | None:
    """Models from the labelled documents that are not held out; None if there are none."""
    samples = training_sample(docs.where(~held_out(F.col("doc_id"))).select("lang", "text"), bytes_per_language)
    return train_models(samples) if samples else None


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document of a corpus folder, marking those not used for training."""
    docs = read_corpus(spark, data_dir, "documents")
    found = identify_languages(docs, fit_language_models(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")
