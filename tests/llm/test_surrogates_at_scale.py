"""Surrogates for very long texts, and where most numbers of a kind are taken."""

from __future__ import annotations

import time

from recordflow.llm import surrogates


def test_most_numbers_are_real_ones(spark):
    """Made-up phone numbers of two digits, 85 of the 100 that exist."""
    entities = spark.createDataFrame([("phone", f"{k:02d}") for k in range(85)], "kind string, identity string")
    found = surrogates.assign_surrogates(entities, "made-up key").collect()
    new = {r["surrogate"] for r in found}
    assert len(found) == len(new) == 85 and not new & {r["identity"] for r in found} and {len(x) for x in new} == {2}


def test_long_runs_of_letters_take_no_longer(spark):
    """One invented text of a million letters, with invented addresses around it."""
    text = "x.y@made-up.example " + "ab" * 500_000 + " a@b.example" + "c+d@e.example"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    (row,) = surrogates.replace_personal_data(docs, "made-up key").collect()
    assert row["n_replaced"] >= 2 and "made-up.example" not in row["text"] and "ab" * 500_000 in row["text"]
    assert time.monotonic() - start < 120
