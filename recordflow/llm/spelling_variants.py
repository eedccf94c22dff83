"""Grouping the spellings of a word: each points to the most frequent one that differs by one character.

The search for neighbours uses grams of variable length.  A gram starts at every position
of a word and grows until it is rare in the vocabulary, so lists of words that share a gram
stay short.  One changed character touches only the grams that cover it.  The most that one
change can touch is known for each word; one gram more, the rarest first, is therefore
enough to meet every neighbour.  Candidates are then compared exactly.

Each list holds words of one length with those that are one character longer.  A shared gram
stands at the same place in both words, or one further on in the longer one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
# A spelling gives way to one that is so many times as frequent.
FORM_RATIO = 2
SHORTEST_GRAM, LONGEST_GRAM = 2, 8
# At most so many grams of each length can be frequent: those with more than one in so many of all places.
FREQUENT_GRAMS = 1 << 16
END = "$"


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in the texts, with A to Z in lower case; a null text has none."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))).alias("word"))
    return words.withColumn("word", F.translate("word", UPPER, LOWER))


def longest_gram(length: int) -> int:
    """Half a word and one character, so that no single change can touch all grams."""
    return min(length // 2 + 1, LONGEST_GRAM)


def frequent_grams(words: DataFrame, most: int = FREQUENT_GRAMS) -> dict[str, int]:
    """The grams that hold more than one in ``most`` of all places in the ``word`` column, and their counts.

    There cannot be more than ``most`` of one length, so the result fits on every machine
    whatever the size of the vocabulary.
    """
    marked = words.select(F.concat("word", F.lit(END)).alias("word"))
    places = marked.agg(F.sum(F.char_length("word"))).first()[0] or 0
    starts = marked.select("word", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("start"))
    tail = starts.select(F.expr(f"substring(word, start, {LONGEST_GRAM})").alias("tail"))
    sizes = F.sequence(F.lit(SHORTEST_GRAM), F.greatest(F.char_length("tail"), F.lit(SHORTEST_GRAM)))
    grams = tail.select("tail", F.explode(sizes).alias("size")).where(F.col("size") <= F.char_length("tail"))
    counts = grams.groupBy(F.expr("left(tail, size)").alias("gram")).agg(F.count("*").alias("n"))
    return {row["gram"]: row["n"] for row in counts.where(F.col("n") * most > places).toLocalIterator()}


def variable_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """A gram for every start in a word: the shortest that is not frequent, up to ``longest`` characters."""
    word += END
    grams = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        grams.append((start, word[start:end]))
    return grams


def most_affected(grams: list[tuple[int, str]], length: int) -> int:
    """The most grams that one changed, deleted or inserted character of the word can touch."""
    changes = [0] * (length + 2)
    for start, gram in grams:
        changes[start] += 1
        changes[start + len(gram)] -= 1
    most = covering = 0
    for change in changes[:length]:
        covering += change
        most = max(most, covering)
    return most


def searched_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a word, one more than a single change can touch.

    Two words that differ by one character share the first gram that the change leaves alone:
    such grams stand in the same order in both words, and only touched grams can come before.
    """
    grams = variable_grams(word, longest, frequent)
    grams.sort(key=lambda place: (frequent.get(place[1], 0), place[1], place[0]))
    return grams[: most_affected(grams, len(word)) + 1]


def near_words(words: DataFrame, most_frequent: int = FREQUENT_GRAMS) -> DataFrame:
    """All pairs ``a, b`` of the distinct words in ``word, n`` that differ by exactly one character, with ``n_a, n_b``.

    Each pair comes once: the shorter word first, or of equally long ones the smaller.
    Words need four characters at least.
    """
    sent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, most_frequent))

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = sent.value
        for batch in batches:
            rows: list[tuple] = []
            for word in batch.column(0).to_pylist():
                # A word meets those of its own length, and as the longer one those of one character less.
                for length in (len(word), len(word) - 1):
                    for start, gram in searched_grams(word, longest_gram(length), frequent):
                        rows.append((length, gram, start, word))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["length", "gram", "start", "word"]
            )

    listed = words.select("word").mapInArrow(list_grams, "length int, gram string, start int, word string")
    listed = checkpointed(listed.select(F.xxhash64("length", "gram").alias("list"), "length", "start", "word"))
    own = listed.where(F.char_length("word") == F.col("length")).select("list", F.col("start").alias("at"), F.col("word").alias("a"))
    other = listed.select("list", "start", F.col("word").alias("b"), (F.char_length("word") > F.col("length")).alias("longer"))
    further = F.col("start") - F.col("at")
    wanted = F.when(F.col("longer"), further.isin(0, 1)).otherwise((further == 0) & (F.col("a") < F.col("b")))
    near = own.join(other, "list").where(wanted & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
    counts = words.select("word", F.col("n").cast("long").alias("n"))
    for side in ("a", "b"):
        near = near.join(counts.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")), side)
    return near.select("a", "n_a", "b", "n_b")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form, n``: where following the forms from a word ends.

    Every form is at least ``FORM_RATIO`` times as frequent as its word, so chains are as
    short as a logarithm of the largest count, and each pass doubles the steps taken.
    """
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = 1 + math.log(most, FORM_RATIO)
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The usual form of every spelling, for a table with one row per occurrence in ``word``.

    Words of fewer than ``min_length`` characters (four at least) or ``min_count`` occurrences
    are left out, and so are nulls.  Returns one row per distinct word: ``word, n``; ``n_near``,
    how many other words differ from it by exactly one inserted, deleted or replaced character;
    ``form``, the most frequent of them (ties: the first in code-point order) if it is at least
    twice as frequent as the word, and its count ``form_n``, else null; ``root``, the end of the
    chain of forms, or the word itself.  More columns are ignored.
    """
    if min_length < 4:
        raise ValueError("words need at least four characters")
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = checkpointed(counts.where(F.col("n") >= min_count))
    near = near_words(counts)
    both = near.select(F.col("a").alias("word"), F.struct(-F.col("n_b"), F.col("b").alias("form")).alias("other")).union(
        near.select("b", F.struct(-F.col("n_a"), F.col("a")))
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    best = best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = counts.join(best, "word", "left")
    taken = F.col("form_n") >= F.lit(FORM_RATIO) * F.col("n")
    found = checkpointed(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(taken, F.col("form")).alias("form"),
            F.when(taken, F.col("form_n")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null").select("word", "form", F.col("form_n").alias("n")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
