"""Finding benchmark text in training documents.

A document word is contaminated when it lies in a run of at least 13 consecutive
words that also stand, in order, in a benchmark item (for a shorter item: the whole
item).  Texts are compared as lower-case words.

Any run of 13 item words contains one whole block of 7 words if the item is cut into
blocks of 7.  One Aho-Corasick automaton over these blocks therefore finds every
possible place in a single pass over a text, and stays as small as the benchmark
itself.  Each hit is then extended word by word to the full common run.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, keep_texts, normalised_words, read_corpus

WINDOW = 13
# Bytes of benchmark text in one automaton; a larger benchmark takes several passes.
AUTOMATON_BYTES = 4_000_000


def word_offsets(text: str) -> list[tuple[int, int]]:
    """Start and end of every word in code points of the original text."""
    spans, start = [], None
    for i, c in enumerate(text):
        inside = ord(c) >= 128 or c.isalnum()
        if inside and start is None:
            start = i
        elif not inside and start is not None:
            spans.append((start, i))
            start = None
    if start is not None:
        spans.append((start, len(text)))
    return spans


class BenchmarkMatcher:
    """An automaton over benchmark items that finds their runs of words in a text."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window, self.step = window, (window + 1) // 2
        by_text: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, text in items:
            if words := tuple(normalised_words(text)):
                by_text.setdefault(words, set()).update([] if item_id is None else [item_id])
        self.items = [(words, sorted(ids)) for words, ids in by_text.items()]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (words, _) in enumerate(self.items):
            size = self.step if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                seeds.setdefault(self._key(words[at : at + size]), []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed, (seed.count(" ") - 1, places))
        if seeds:
            self.automaton.make_automaton()

    @staticmethod
    def _key(words: list[bytes] | tuple[bytes, ...]) -> str:
        return " " + b" ".join(words).decode("latin-1") + " "

    def __call__(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word ranges (end exclusive, joined) that stand in an item, and the ids of those items."""
        if not words or not self.items:
            return [], set()
        text = self._key(words)
        starts: list[int] = []
        done: dict[tuple[int, int], int] = {}
        runs, ids = [], set()
        for end, (size, places) in self.automaton.iter(text):
            if not starts:
                at = 1
                for word in words:
                    starts.append(at)
                    at += len(word) + 1
            first = bisect.bisect_left(starts, end) - size
            for item, at in places:
                if done.get((item, first - at), -1) >= first + size:
                    continue
                own = self.items[item][0]
                a, b = first, first + size
                while a > 0 and at - (first - a) > 0 and words[a - 1] == own[at - (first - a) - 1]:
                    a -= 1
                while b < len(words) and at + b - first < len(own) and words[b] == own[at + b - first]:
                    b += 1
                done[(item, first - at)] = b
                if b - a >= min(self.window, len(own)):
                    runs.append((a, b))
                    ids.update(self.items[item][1])
        return join_ranges(runs), ids


def join_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], b))
        else:
            joined.append((a, b))
    return joined


def _block_count(benchmark: DataFrame, automaton_bytes: int) -> int:
    """How many automata of about ``automaton_bytes`` of text the benchmark takes."""
    return 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // automaton_bytes


def _block(benchmark: DataFrame, number: int, count: int) -> list[tuple[str | None, str | None]]:
    """The items of one automaton, small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
    return [(row["item_id"], row["text"]) for row in own.toLocalIterator()]


def _hits(texts: DataFrame, benchmark: DataFrame, window: int, count: int) -> DataFrame:
    """``row, n_words, runs, item_ids`` for the rows of ``texts`` (``row, text``) with benchmark text in them.

    One automaton after the other scans all texts, and only what it finds is written down.
    """
    pair = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    kinds = {"row": pa.int64(), "n_words": pa.int64(), "runs": pair, "item_ids": pa.list_(pa.string())}
    found = []
    for number in range(count):
        sent = texts.sparkSession.sparkContext.broadcast(_block(benchmark, number, count))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            matcher = BenchmarkMatcher(sent.value, window)
            for batch in batches:
                rows = []
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    words = normalised_words(text.as_py())
                    runs, ids = matcher(words)
                    if runs:
                        pairs = [{"a": a, "b": b} for a, b in runs]
                        rows.append({"row": row, "n_words": len(words), "runs": pairs, "item_ids": sorted(ids)})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

        schema = "row long, n_words long, runs array<struct<a:int,b:int>>, item_ids array<string>"
        found.append(checkpointed(texts.mapInArrow(scan, schema)))
        sent.unpersist()
    together = reduce(DataFrame.unionByName, found).groupBy("row")
    return together.agg(
        F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("runs")).alias("runs"),
        F.flatten(F.collect_list("item_ids")).alias("item_ids"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Benchmark text in every document of ``docs`` (``doc_id, text``), for items ``item_id, text``.

    Returns one row per document: ``doc_id, n_words, n_hit`` (words within benchmark
    runs), ``item_ids`` (sorted as text) and ``passages``, the runs as ``start, end``
    in code points of the original text.  Null and empty texts have no words and no
    passages, as documents or as items.  An item without id still marks words but is
    not listed.  Items with the same id count as one.  More columns are ignored.

    A benchmark of several automata is searched for one automaton at a time; what they
    find in a row is put together by row, so repeated and missing ids make no difference.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs, ids = F.expr("cast(array() as array<struct<a:int,b:int>>)"), F.expr("cast(array() as array<string>)")
    count = _block_count(benchmark, automaton_bytes)
    if count == 1:
        return _report(docs.select("doc_id", "text", runs.alias("runs"), ids.alias("item_ids")), kind, _block(benchmark, 0, 1), window)
    numbered = checkpointed(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    found = numbered.join(_hits(numbered.select("row", "text"), benchmark, window, count).drop("n_words"), "row", "left")
    known = found.select("doc_id", "text", F.coalesce("runs", runs).alias("runs"), F.coalesce("item_ids", ids).alias("item_ids"))
    return _report(known, kind, [], window)


def _report(docs: DataFrame, kind: str, items: list, window: int) -> DataFrame:
    """Counts and offsets of the ``runs`` known already and of those that an automaton of ``items`` finds."""
    sent = docs.sparkSession.sparkContext.broadcast(items)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = BenchmarkMatcher(sent.value, window)
        for batch in batches:
            rows = []
            for text, runs, ids in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                text = text.as_py()
                words = normalised_words(text)
                found, new = matcher(words)
                if before := [(r["a"], r["b"]) for r in runs.as_py()]:
                    found = join_ranges([*before, *found])
                places = word_offsets(text) if found else []
                passages = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in found]
                rows.append((len(words), sum(b - a for a, b in found), sorted({*ids.as_py(), *new}), passages))
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in kinds]
            made = [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "n_words", "n_hit", "item_ids", "passages"])

    found = "n_words long, n_hit long, item_ids array<string>, passages array<struct<start:int,end:int>>"
    return docs.mapInArrow(scan, f"doc_id {kind}, {found}")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The documents with less than one word in twenty in benchmark runs, with all their columns.

    Every row is judged by its own text, whatever its id and however large the benchmark.
    """
    count = _block_count(benchmark, automaton_bytes)
    if count > 1:
        numbered = checkpointed(docs.select("*", F.monotonically_increasing_id().alias("_row")))
        hits = _hits(numbered.select(F.col("_row").alias("row"), "text"), benchmark, WINDOW, count)
        places = F.flatten(F.transform("runs", lambda run: F.sequence(run["a"], run["b"] - 1)))
        judged = hits.select("row", "n_words", F.size(F.array_distinct(places)).alias("n_hit")).where(is_contaminated())
        return numbered.join(judged, F.col("_row") == F.col("row"), "left_anti").select(*docs.columns)
    sent = docs.sparkSession.sparkContext.broadcast(_block(benchmark, 0, 1))

    def make_test() -> Callable[[list[str | None]], list[bool]]:
        matcher = BenchmarkMatcher(sent.value)

        def is_clean(text: str | None) -> bool:
            words = normalised_words(text)
            hit = sum(b - a for a, b in matcher(words)[0])
            return hit == 0 or hit * 20 < len(words)

        return lambda texts: list(map(is_clean, texts))

    return keep_texts(docs, make_test)


def is_contaminated() -> F.Column:
    """At least one word in twenty lies in benchmark runs."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document of a corpus folder."""
    found = find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "passages",
    )
