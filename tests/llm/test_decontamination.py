"""Removing and reporting benchmark text gives the same rows for any number of automata."""

from __future__ import annotations

import hashlib
import random

import pytest

from recordflow.llm import decontamination as dc

ITEM = " ".join(f"word{i}" for i in range(20))
OTHER = " ".join(f"term{i}" for i in range(15))


@pytest.mark.parametrize("automaton_bytes", [dc.AUTOMATON_BYTES, 40])
def test_rows_are_judged_by_their_own_text(spark, automaton_bytes):
    rows = [
        (None, f"no id {ITEM}", 1), (None, "no id, clean", 2), (7, f"shared id {OTHER}", 3), (7, "shared id, clean", 4),
        (8, f"{ITEM} {OTHER} " + "filler " * 700, 5), (8, f"{ITEM} {OTHER} " + "filler " * 600, 6), (9, None, 7), (9, "", 8),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    items = spark.createDataFrame([("a", ITEM), ("b", OTHER), ("c", None)], "item_id string, text string")
    kept = dc.drop_contaminated(docs, items, automaton_bytes)
    # 35 of 735 words are less than one in twenty, 35 of 635 are not
    assert kept.columns == docs.columns and sorted(r["runs"] for r in kept.collect()) == [2, 4, 5, 7, 8]
