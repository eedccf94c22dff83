"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes.  Where a token of each ends at the
same byte, the text is cut, so every piece between two such cuts (a group) holds whole
tokens of both.  All tokens of a group that come from different tokenizers are linked.
How many documents hold a pair of ids linked says how well one id stands for the other.

The ends of both sequences are merged along the merge path: diagonals of equal distance
cut the path into pieces of equal work, a binary search finds where each diagonal meets
the path, and each piece is then merged without regard to the others.  One long text is
therefore cut up like many short ones.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, read_corpus
from recordflow.session import new_work_folder

# How a byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Token ends in one piece of the merge path.
PIECE_ENDS = 1 << 16
# Characters of text that are encoded and merged at once; a longer text goes alone.
CHUNK_CHARS = 1 << 20
# Encoded segments are kept for later texts until they have so many tokens.
KEPT_TOKENS = 1 << 22
# A group with more links than this is counted by its distinct ids.
PLAIN_LINKS = 1 << 12
# Id pairs that hold at least one in so many of all documents' pairs are sent to every task.
COMMON_PAIRS = 1 << 17


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary, from the contents of its JSON file.

    The ids of such a vocabulary rise in merge order, so they serve as merge ranks.
    """

    def __init__(self, contents: bytes):
        definition = json.loads(contents)
        special = {token["content"] for token in definition["added_tokens"]}
        symbols = byte_symbols()
        ranks = {
            bytes(symbols[c] for c in token): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in special
        }
        self.token_bytes = [b""] * (1 + max(definition["model"]["vocab"].values()))
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentence-piece model, from the contents of its file; it puts a space before each text itself."""

    def __init__(self, contents: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=contents)
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(k) else piece.replace("▁", " ").encode()
            for k in range(self._model.get_piece_size())
            for piece in [self._model.id_to_piece(k)]
        ]
        # Whether no piece goes on behind a space, so that words are encoded alike alone and in a text.
        self.splits_at_spaces = not any(b" " in token.lstrip(b" ") for token in self.token_bytes)

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def segments(text: str) -> list[str]:
    """Parts of a text that can be encoded on their own, each with the space before it: words, or the whole text.

    Only longer runs of white space are encoded with regard to what follows a space.
    """
    return [text] if "  " in text or text.startswith(" ") or text.endswith(" ") else text.split(" ")


class SegmentTokens:
    """The tokens of text segments, in one array a tokenizer, each segment encoded once."""

    def __init__(self, tokenizers: tuple[ByteTokenizer, PieceTokenizer]):
        self._tokenizers = tokenizers
        self._numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        self._ids = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self._starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self._exact = np.zeros(0, bool)

    def numbers(self, parts: list[str]) -> np.ndarray:
        """The segments' numbers, encoding those that are new."""
        if len(self._ids[0]) > KEPT_TOKENS:
            self.__init__(self._tokenizers)
        known = len(self._numbers)
        found = np.fromiter(map(self._numbers.__getitem__, parts), np.int64, len(parts))
        new = list(itertools.islice(self._numbers, known, None))
        exact = np.ones(len(new), bool)
        for side, tokenizer in enumerate(self._tokenizers):
            encoded = tokenizer(new)
            written = tokenizer.token_bytes.__getitem__
            same = [b"".join(map(written, ids)) == b" " + part.encode() for ids, part in zip(encoded, new, strict=True)]
            exact &= np.array(same, bool)
            self._ids[side] = np.append(self._ids[side], np.array(list(itertools.chain.from_iterable(encoded)), np.int64))
            ends = self._starts[side][-1] + np.cumsum([len(ids) for ids in encoded], dtype=np.int64)
            self._starts[side] = np.append(self._starts[side], ends)
        self._exact = np.append(self._exact, exact)
        return found

    def exact(self, numbers: np.ndarray) -> np.ndarray:
        """Whether both tokenizers give back the segments byte by byte."""
        return self._exact[numbers]

    def tokens(self, side: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these segments in turn, and how many each has."""
        starts = self._starts[side][numbers]
        sizes = self._starts[side][numbers + 1] - starts
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self._ids[side][places], sizes


def path_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every ``work``-th step of merging two sorted arrays stands in each of them.

    Of equal elements, that of ``a`` comes first.  All diagonals are searched at once.
    """
    steps = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        from_a = np.zeros(len(steps), bool)
        from_a[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low = np.where(open_ & from_a, middle + 1, low)
        high = np.where(open_ & ~from_a, middle, high)
    return low, steps - low


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches between neighbouring ends in one piece of the path.

    Returns for each where it ends, and how many ends of ``a`` and of ``b`` lie before that.
    The tokens of these numbers overlap in the stretch.
    """
    ends = np.concatenate((a, b))
    ends.sort(kind="stable")
    ends = ends[np.append(True, np.diff(ends) != 0)]
    return ends, np.searchsorted(a, ends), np.searchsorted(b, ends)


def group_bounds(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The number of ``a`` and ``b`` tokens up to the end of each group, from the sorted ends of all tokens."""
    at_a, at_b = path_cuts(a, b, work)
    after_a, after_b = [], []
    for k in range(len(at_a) - 1):
        own_a, own_b = a[at_a[k] : at_a[k + 1]], b[at_b[k] : at_b[k + 1]]
        if at_a[k] and len(own_b) and own_b[0] == a[at_a[k] - 1]:
            # Stitch: the end of a that equals this one stands last in the piece before.
            after_a.append(at_a[k : k + 1])
            after_b.append(at_b[k : k + 1] + 1)
        ends, before_a, before_b = overlaps(own_a, own_b)
        if len(own_a) and len(own_b):
            shared = (own_a[np.minimum(before_a, len(own_a) - 1)] == ends) & (own_b[np.minimum(before_b, len(own_b) - 1)] == ends)
            after_a.append(before_a[shared] + at_a[k] + 1)
            after_b.append(before_b[shared] + at_b[k] + 1)
    if not after_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(after_a), np.concatenate(after_b)


def group_links(
    a: np.ndarray, b: np.ndarray, after_a: np.ndarray, after_b: np.ndarray, owner: np.ndarray, b_ids: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked ids of every document: the ``owner`` of the group, ``a_id * b_ids + b_id``, and how often."""
    size_a, size_b = np.diff(after_a, prepend=0), np.diff(after_b, prepend=0)
    links = size_a * size_b
    plain = np.flatnonzero(links <= PLAIN_LINKS)
    group = np.repeat(plain, links[plain])
    place = np.arange(len(group)) - np.repeat(np.cumsum(links[plain]) - links[plain], links[plain])
    first_a, first_b = after_a - size_a, after_b - size_b
    pairs = [a[first_a[group] + place // size_b[group]] * b_ids + b[first_b[group] + place % size_b[group]]]
    owners, times = [owner[group]], [np.ones(len(group), np.int64)]
    for k in np.flatnonzero(links > PLAIN_LINKS):
        ids_a, times_a = np.unique(a[first_a[k] : after_a[k]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[k] : after_b[k]], return_counts=True)
        pairs.append(np.add.outer(ids_a * b_ids, ids_b).ravel())
        times.append(np.multiply.outer(times_a, times_b).ravel())
        owners.append(np.full(len(pairs[-1]), owner[k]))
    all_owners, all_pairs, all_times = map(np.concatenate, (owners, pairs, times))
    if not len(all_pairs):
        return all_owners, all_pairs, all_times
    order = np.lexsort((all_pairs, all_owners))
    all_owners, all_pairs = all_owners[order], all_pairs[order]
    new = np.flatnonzero(np.append(True, (np.diff(all_owners) != 0) | (np.diff(all_pairs) != 0)))
    return all_owners[new], all_pairs[new], np.add.reduceat(all_times[order], new)


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    FIELDS = {
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "n_groups": pa.int64(),
        "n_links": pa.int64(),
        "groups_sha256": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "times": pa.list_(pa.int64()),
    }

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a, self.b = ByteTokenizer(byte_model), PieceTokenizer(piece_model)
        self._segments = SegmentTokens((self.a, self.b))
        self.length_a = np.array([len(t) for t in self.a.token_bytes])
        self.length_b = np.array([len(t) for t in self.b.token_bytes])
        # The ids as text with what follows them: inside a group's list, and at its end.
        numbers_a, numbers_b = range(len(self.length_a)), range(len(self.length_b))
        written = [f"{k}{after}" for numbers, end in ((numbers_a, "|"), (numbers_b, ";")) for after in (",", end) for k in numbers]
        self.written = np.array(written, "S").view(np.uint8).reshape(len(written), -1)

    def _encode(self, texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, the ids of all texts in turn and how many each text has.

        A text has none where a tokenizer does not give it back.
        """
        parts = [(segments(text) if self.b.splits_at_spaces else [text]) if text else [] for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        numbers = self._segments.numbers(list(itertools.chain.from_iterable(parts)))
        faults = np.bincount(owner, ~self._segments.exact(numbers), len(texts))
        kept = faults[owner] == 0
        numbers, owner = numbers[kept], owner[kept]
        encoded = (self._segments.tokens(side, numbers) for side in (0, 1))
        return tuple((ids, np.bincount(owner, sizes, len(texts)).astype(np.int64)) for ids, sizes in encoded)

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        """The ids of both tokenizers in every group of one text."""
        (a, _), (b, _) = self._encode([text])
        bounds = group_bounds(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        start_a = start_b = 0
        found = []
        for end_a, end_b in zip(*bounds, strict=True):
            found.append((a[start_a:end_a].tolist(), b[start_b:end_b].tolist()))
            start_a, start_b = end_a, end_b
        return found

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``FIELDS`` for some texts, merged as one sequence."""
        (a, n_a), (b, n_b) = self._encode(texts)
        after_a, after_b = group_bounds(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        owner = np.searchsorted(np.cumsum(n_a), after_a)  # the text that each group is part of
        places = np.arange(len(texts) + 1)
        links = np.diff(after_a, prepend=0) * np.diff(after_b, prepend=0)
        running = np.append(0, np.cumsum(links))
        firsts = np.searchsorted(owner, places)
        owners, pairs, times = group_links(a, b, after_a, after_b, owner, len(self.length_b))
        offsets = pa.array(np.searchsorted(owners, places), pa.int32())
        return [
            pa.array(n_a),
            pa.array(n_b),
            pa.array(np.diff(firsts)),
            pa.array(np.diff(running[firsts])),
            pa.array(self._digests(a, b, after_a, after_b, n_a + n_b), pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(pairs, pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
        ]

    def _digests(self, a: np.ndarray, b: np.ndarray, after_a: np.ndarray, after_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        parts_a, parts_b = a.copy(), b + 2 * len(self.length_a)
        parts_a[after_a - 1] += len(self.length_a)
        parts_b[after_b - 1] += len(self.length_b)
        # Put the groups' lists in turn: each token moves back by the other side's tokens before it.
        size_a, size_b = np.diff(after_a, prepend=0), np.diff(after_b, prepend=0)
        parts = np.empty(len(a) + len(b), np.int64)
        parts[np.arange(len(a)) + np.repeat(after_b - size_b, size_a)] = parts_a
        parts[np.arange(len(b)) + np.repeat(after_a, size_b)] = parts_b
        written = self.written[parts]
        used = written != 0
        before = np.append(0, np.cumsum(np.count_nonzero(used, axis=1)))
        letters = written[used].tobytes()
        firsts = before[np.append(0, np.cumsum(sizes))].tolist()
        return [hashlib.sha256(letters[i : j - 1]).hexdigest() if j > i else "" for i, j in itertools.pairwise(firsts)]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``CHUNK_CHARS`` bytes each."""
    start = size = 0
    for k, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + length > CHUNK_CHARS:
            yield start, k
            start, size = k, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """The token groups of every text of ``docs`` (``doc_id, text``), for two tokenizers' file contents.

    Returns one row per input row: ``doc_id``; ``n_a, n_b, n_groups, n_links``; ``groups_sha256``;
    ``pairs``, the distinct linked ids as ``a_id * (size of b's vocabulary) + b_id``; and ``times``,
    how often the document links them.  Texts that are null or empty, or that a tokenizer does not
    give back byte by byte, have no tokens: zeros, an empty digest and no pairs.  More columns are
    ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*sent.value)
        for batch in batches:
            for start, end in _chunks(batch.column(1)):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *align(part.column(1).to_pylist())], ["doc_id", *align.FIELDS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {fields}")


def pair_counts(aligned: DataFrame, b_ids: int) -> DataFrame:
    """For every linked id pair, ``n``: how many documents hold it, and ``best``: whether no other of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = checkpointed(counts.withColumn("a_id", F.floor(F.col("pair") / F.lit(b_ids))))
    highest = counts.groupBy("a_id").agg(F.max("n").alias("highest"))  # one row per id of a vocabulary
    return counts.join(F.broadcast(highest), "a_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_quality(docs: DataFrame, byte_model: bytes, piece_model: bytes, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Token alignment of every document, and how usual its links are in all documents.

    Returns the columns of ``align_tokens`` without the pairs, then ``n_best`` (links to the id that
    the most documents link with their first id, ties included) and ``count_sum`` (the number of
    documents that hold a link's pair, summed over the links).

    Common pairs are looked up in a table that every task gets.  It holds pairs that make up at
    least one in ``common_pairs`` of all documents' pairs, so it has no more rows than that.  The
    rare ones are joined by a shuffle, where none can be a hot key.
    """
    spark = docs.sparkSession
    b_ids = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    folder = new_work_folder(spark, "tokens")
    align_tokens(docs, byte_model, piece_model).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    counts = checkpointed(pair_counts(aligned, b_ids))
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * F.lit(common_pairs) >= F.lit(total)
    common = F.broadcast(counts.where(is_common))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = links.join(common, "pair", "left_anti").join(counts.where(~is_common), "pair")
    sums = (
        links.join(common, "pair")
        .unionByName(rare)
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    )
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        *(c for c in aligned.columns if c not in ("row", "pairs", "times")),
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
    )


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from a folder of the submitting machine (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between the tokens of a byte-level and a sentence-piece vocabulary, for every document of a corpus folder."""
    docs = read_corpus(spark, data_dir, "documents")
    return link_quality(docs, read_model("byte_bpe_50k.json"), read_model("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
