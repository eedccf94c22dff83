"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_variants(words, min_length=sv.MIN_LENGTH, min_count=sv.MIN_COUNT):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 2 * counts[w]}
    rows = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


def made_up_words(draw: random.Random, letters: str, stems: int) -> list[str]:
    """Invented words with some changes of one character, in very unequal numbers."""
    words = []
    for _ in range(stems):
        word = "".join(draw.choices(letters, k=draw.randrange(4, 13)))
        for times in (40, 18, 9, 4, 3, 2):
            words += [word] * draw.randrange(1, times + 1)
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", draw.choice(letters)]) + word[at + draw.choice([0, 1]) :]
    return words


@pytest.mark.parametrize(("letters", "stems"), [("ab", 40), ("abcdeé", 60), ("aä😀", 30)])
def test_variants_equal_a_comparison_of_all_words(spark, letters, stems):
    words = made_up_words(random.Random(len(letters)), letters, stems) + [None, "", "ab", "abcd"] * 4
    words += ["q" * 3000] * 3 + ["q" * 3001] * 7
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert sorted(map(tuple, sv.spelling_variants(df).collect())) == slow_variants(words)


def test_neighbours_share_a_searched_gram_for_any_dictionary():
    draw = random.Random(9)
    for _ in range(3000):
        a = "".join(draw.choices("abc", k=draw.randrange(4, 12)))
        at = draw.randrange(len(a) + 1)
        b = a[:at] + draw.choice("abc") + a[at + draw.choice([0, 1]) :]
        frequent = {g: draw.randrange(1, 9) for w in (a, b) for i in range(len(w)) for g in [w[i : i + draw.randrange(2, 6)]]}
        if a != b and len(b) >= len(a):
            longest = sv.longest_gram(len(a))
            found_a, found_b = (sv.searched_grams(w, longest, frequent) for w in (a, b))
            moved = {(i, g) for i, g in found_b} | {(i - len(b) + len(a), g) for i, g in found_b}
            assert moved & set(found_a), (a, b, frequent)


def test_words_of_texts(spark):
    texts = ["Ab-cÉd x×y_Z9 straße", None, "", "ŒUVRE"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, sv.text_words(df).collect()))
    wanted = [(k, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for k, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert got == sorted(wanted)


def test_empty_table_and_short_words(spark):
    empty = spark.createDataFrame([], "word string").withColumn("n", F.lit(1))
    assert sv.spelling_variants(empty).collect() == []
    with pytest.raises(ValueError, match="four"):
        sv.spelling_variants(empty, min_length=3)
