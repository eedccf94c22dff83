"""Text signals against plain Python, and voting rules on made-up documents with known quality."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from recordflow.llm import quality_rules as qr

DOCS = "doc_id long, text string"


def slow_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(covered),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_letters": sum(c.isalpha() for c in text),
        "n_capitals": sum(c.isupper() for c in text),
    }


def test_signals_equal_plain_counts(spark):
    draw = random.Random(2)
    parts = ["a", "b", "É", "😀", "#", "x|y", "<b>", " ", " ", "\n", "\n", "\t", "\r\n", "\x0b", "Zz", "\\", "^", "-", "]", " "]
    texts = [None, "", " \n ", "a a a a", "a b c a b", "one two three", "x\n x\nx\n\n\nx"]
    texts += ["".join(draw.choices(parts, k=draw.randrange(1, 90))) for _ in range(300)] + ["ab cd\n" * 20000]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], DOCS).withColumn("n_words", F.lit("x"))
    rows = {r["doc_id"]: r.asDict() for r in qr.quality_signals(docs).collect()}
    for k, text in enumerate(texts[:-1]):
        assert rows[k] == {"doc_id": k, **slow_signals(text)}, text
    assert [rows[len(texts) - 1][c] for c in ("n_words", "n_repeat_words", "n_lines", "n_dup_lines")] == [40000, 40000, 20000, 19999]


def test_estimation_finds_reliable_rules(spark):
    """Votes drawn for documents of known quality: two good rules, one careless, one that guesses."""
    draw = random.Random(4)
    rows = []
    for k in range(4000):
        good = draw.random() < 0.7
        votes = [
            (1 if good == (draw.random() < accuracy) else -1) if draw.random() < 0.9 else 0 for accuracy in (0.97, 0.95, 0.8, 0.5)
        ]
        rows.append((k, good, votes))
    voted = spark.createDataFrame(rows, "doc_id long, good boolean, votes array<int>")
    share, odds = qr.estimate_rules(voted, 4)
    assert abs(share - 0.7) < 0.05
    strength = [by[qr.GOOD] - by[qr.BAD] for by in odds]
    assert strength[0] > strength[2] > strength[3] and abs(strength[3]) < 0.5
    chance = qr._chance_of_good(share, odds)
    right = voted.where((chance >= 0.5) == F.col("good")).count()
    assert right / len(rows) > 0.95


def test_no_rows_null_texts_and_repeated_ids(spark):
    assert qr.judge_quality(spark.createDataFrame([], DOCS)).collect() == []
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word " * 60)], DOCS)
    got = {(r["doc_id"], r["n_words"], r["base_failed"], r["kept"]) for r in qr.judge_quality(docs).collect()}
    assert got == {(1, 0, True, False), (None, 60, True, False)}


def test_labelled_documents_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = qr.judge_quality(docs).where(~F.col("base_failed")).join(labels, "doc_id")
    counts = {(r["label"], r["kept"]): r["count"] for r in judged.groupBy("label", "kept").count().collect()}
    assert counts.get((0, False), 0) > 20 * counts.get((0, True), 0)
    assert counts[1, True] > 20 * counts.get((1, False), 0)
