"""Near-duplicate candidates: how far prefixes are shortened, how many pairs are found, and rows that share an id."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import near_duplicates
from recordflow.llm.language_id import train_models

DOCS = "doc_id long, text string"


def pairs_of_texts(count: int, words: int, edits: int, seed: int) -> list[tuple[int, str]]:
    """Made-up texts ``2k`` and ``2k + 1`` that differ in ``edits`` words far from each other."""
    draw = random.Random(seed)
    rows = []
    for k in range(count):
        text = [f"w{draw.randrange(10**6)}" for _ in range(words)]
        other = text[:]
        for e in range(edits):
            other[10 + e * (words - 20) // max(edits, 1)] = f"new{draw.randrange(10**6)}"
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(other))]
    return rows


def matched_depths(monkeypatch) -> list[int]:
    depths, links = [], near_duplicates._prefix_links
    monkeypatch.setattr(near_duplicates, "_prefix_links", lambda forest, depth, s: depths.append(depth) or links(forest, depth, s))
    return depths


def test_prefixes_are_shortened_only_for_weak_links(spark, monkeypatch):
    depths = matched_depths(monkeypatch)
    strong = near_duplicates.near_duplicate_classes(spark.createDataFrame(pairs_of_texts(40, 1000, 1, 1), DOCS))
    assert strong.where("n_links = 1").count() == 80 and len(depths) == 1
    depths.clear()
    # 11 edits change 55 of 496 shingles: a similarity of 441 / 551 = 0.8004.
    weak = near_duplicates.near_duplicate_classes(spark.createDataFrame(pairs_of_texts(300, 500, 11, 2), DOCS))
    assert weak.where("n_links = 1").count() >= 0.99 * 600
    assert len(depths) == 2 and depths[1] < depths[0]


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.8, 0.95, 1.0])
def test_the_forest_can_reach_its_recall(similarity):
    trees = near_duplicates.trees_needed(similarity, 0.999)
    depth = near_duplicates.prefix_length(similarity, 0.999, trees)
    assert depth >= 1 and 1 - (1 - similarity**depth) ** trees >= 0.999 - 1e-9


def test_low_similarities_are_found(spark):
    # 40 edits change 200 of 496 shingles: a similarity of 296 / 696 = 0.43.
    docs = spark.createDataFrame(pairs_of_texts(60, 500, 40, 3), DOCS)
    assert near_duplicates.near_duplicate_classes(docs, similarity=0.4).where("n_links = 1").count() >= 118


def test_texts_that_share_an_id_are_dropped_one_by_one(spark):
    copy, own = "one text that stands here two times", "another text that nobody else has"
    rows = [(1, copy), (7, copy), (7, own), (None, copy), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"text_key": F.lit("x"), "copy_key": F.lit(1)})
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, copy), (7, own), (None, copy), (8, None), (9, "")}


def test_languages_keep_their_contexts_beside_others():
    # Made-up languages, each with letters of its own.
    draw = np.random.default_rng(1)
    samples = {f"l{k}": [bytes((100 + 8 * k + draw.integers(0, 8, 20_000)).tolist())] for k in range(12)}

    def contexts(chosen: dict[str, list[bytes]]) -> int:
        models = train_models(chosen)
        return len(models.bits) // models.size - 1  # without the root

    alone = sum(contexts({name: texts}) for name, texts in samples.items())
    assert alone > 400 and contexts(samples) >= 0.95 * alone
