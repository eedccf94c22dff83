"""Judging text quality by rules that vote, with the votes weighed by how the rules agree.

Each rule calls a document good or bad, or abstains.  Expectation-maximisation estimates from
the votes alone how often each rule votes which way on good and on bad documents, and with
that how likely each document is to be good.  A rule that often errs counts little; one that
never speaks up against good documents counts much when it does.

Everything here is made of built-in expressions.  Texts are read once; the estimation works on
the distinct combinations of votes, of which there are at most 3 to the power of the rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, read_corpus

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"
# Words of a window; windows found twice mark their words as repeated.
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Documents stay from this probability of being good.
KEEP_FROM = 0.5
GOOD, BAD, ABSTAIN = 1, -1, 0
# Votes of each kind that every rule is taken to have cast on either class beforehand.
PRIOR_VOTES = 1.0
MAX_ROUNDS, TOLERANCE = 100, 1e-4


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use).getItem(0)


def repeated_words(words: Column) -> Column:
    """How many of an array's words lie in a window of three words that occurs twice or more in it.

    Windows are told apart by 64-bit hashes.
    """
    n_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))

    def windows(hashes: Column) -> Column:
        found = F.slice(hashes, 1, n_windows)
        for k in range(1, REPEAT_WINDOW):
            found = F.zip_with(found, F.slice(hashes, k + 1, n_windows), lambda a, b: F.xxhash64(a, b))
        return found

    def covered(places: Column) -> Column:
        # Equal windows are neighbours once sorted.
        pairs = F.size(places) - 1
        same = F.zip_with(
            F.slice(places, 1, pairs),
            F.slice(places, 2, pairs),
            lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])),
        )
        starts = F.array_distinct(F.flatten(F.filter(same, lambda pair: pair.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + REPEAT_WINDOW - 1)))))

    def count(found: Column) -> Column:
        places = F.transform(found, lambda window, k: F.struct(window.alias("window"), k.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_bind(F.sort_array(places), covered))

    return _bind(_bind(F.transform(words, lambda word: F.xxhash64(word)), windows), count).cast("long")


def _count_characters(others: str) -> Column:
    """Characters of ``text`` outside the class ``others``."""
    return F.char_length(F.regexp_replace("text", f"{others}+", "")).cast("long")


def quality_signals(docs: DataFrame) -> DataFrame:
    """Counts over every whole text of ``docs`` (``doc_id, text``).

    Per row: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words within three-word
    windows that the text holds twice or more), ``n_letters`` and ``n_capitals``.  A null text counts as
    empty.  More columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(f"[^{SPACE}]")))

    def in_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    def in_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        )

    return docs.select(
        "doc_id",
        F.inline(F.array(_bind(words, in_words))),
        text.alias("text"),
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_repeat_words",
        F.inline(F.array(_bind(lines, in_lines))),
        _count_characters(f"[^{SYMBOLS}]").alias("n_symbols"),
        _count_characters(r"\P{L}").alias("n_letters"),
        _count_characters(r"\P{Lu}").alias("n_capitals"),
    )


def rules() -> dict[str, tuple[Column, Column]]:
    """Name, when a rule votes bad, and when it votes good; else it abstains.  Counts are those of ``quality_signals``."""
    words, chars, letters = F.col("n_words"), F.col("word_chars"), F.col("n_letters")
    return {
        "length": (words < MIN_WORDS, words >= 2 * MIN_WORDS),
        "word_size": ((chars < 3 * words) | (chars > 10 * words), (chars >= 4 * words) & (chars <= 8 * words)),
        "symbols": (10 * F.col("n_symbols") > words, 100 * F.col("n_symbols") <= words),
        "letters": (10 * letters < 7 * chars, 10 * letters >= 9 * chars),
        "capitals": (10 * F.col("n_capitals") > 3 * letters, 10 * F.col("n_capitals") <= letters),
        "repeats": (5 * F.col("n_repeat_words") > words, 20 * F.col("n_repeat_words") <= words),
        "lines": (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"), (F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0)),
    }


def cast_votes(signals: DataFrame, by: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add ``votes``, one of good (1), bad (-1) and abstention (0) for each rule in turn."""
    votes = [F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN) for bad, good in by.values()]
    return signals.withColumn("votes", F.array(*votes))


def _chance_of_good(share: float, odds: list[dict[int, float]]) -> Column:
    """Probability that a document with these ``votes`` is good, from the prior share and each vote's log-odds."""
    score = F.lit(math.log(share / (1 - share)))
    for k, by_vote in enumerate(odds):
        vote = F.col("votes")[k]
        score += F.when(vote == GOOD, by_vote[GOOD]).when(vote == BAD, by_vote[BAD]).otherwise(by_vote[ABSTAIN])
    return 1 / (1 + F.exp(-score))


def estimate_rules(voted: DataFrame, n_rules: int) -> tuple[float, list[dict[int, float]]]:
    """The share of good documents, and per rule how each vote shifts the log-odds of good.

    Starts from the share of good votes and alternates between judging the documents and
    counting each rule's votes on good and on bad ones, until the share is settled.
    """
    patterns = checkpointed(voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1))
    cast = F.size(F.filter("votes", lambda v: v != ABSTAIN))
    chance = (F.size(F.filter("votes", lambda v: v == GOOD)) + 1) / (cast + 2)
    share, odds = 0.5, [{GOOD: 0.0, BAD: 0.0, ABSTAIN: 0.0}] * n_rules
    for _ in range(MAX_ROUNDS):
        judged = patterns.select("votes", "n", (F.col("n") * chance).alias("good"))
        sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        for k in range(n_rules):
            for vote in (GOOD, BAD, ABSTAIN):
                here = F.col("votes")[k] == vote
                sums += [F.sum(F.when(here, F.col(c))).alias(f"{c}{k}{vote}") for c in ("n", "good")]
        row = judged.agg(*sums).first()
        if not row["n"]:
            break
        before, good, bad = share, row["good"], row["n"] - row["good"]
        share = (good + PRIOR_VOTES) / (row["n"] + 2 * PRIOR_VOTES)
        odds = [
            {
                vote: math.log((own_good + PRIOR_VOTES) / (good + 3 * PRIOR_VOTES))
                - math.log(((row[f"n{k}{vote}"] or 0) - own_good + PRIOR_VOTES) / (bad + 3 * PRIOR_VOTES))
                for vote in (GOOD, BAD, ABSTAIN)
                for own_good in [row[f"good{k}{vote}"] or 0.0]
            }
            for k in range(n_rules)
        ]
        chance = _chance_of_good(share, odds)
        if abs(share - before) < TOLERANCE:
            break
    return share, odds


def judge_quality(docs: DataFrame) -> DataFrame:
    """The signals and ``votes`` of every document, with ``quality``, its probability of being good.

    ``base_failed`` marks texts of fewer than 50 words and those with more than half of their words
    in repeated windows.  ``kept`` is false for them, and else says whether ``quality`` is 0.5 or more.
    One row per input row, also for null and empty texts and repeated ids.
    """
    by = rules()
    voted = checkpointed(cast_votes(quality_signals(docs), by))
    share, odds = estimate_rules(voted, len(by))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = voted.withColumns({"quality": _chance_of_good(share, odds), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of a corpus folder."""
    return judge_quality(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
