"""Operators that compare or count over a whole corpus, on small rows."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm import embedding_duplicates, near_duplicates, source_mixing, surrogates, tool_calls
from recordflow.llm.common import normalised_words
from recordflow.llm.components import connected_components

DOCS = "doc_id long, text string"


def edited(words: list[str], edits: int, draw: random.Random) -> str:
    words = words[:]
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def slow_components(nodes, links) -> dict:
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            if first[a] != least or first[b] != least:
                first[a] = first[b] = least
                changed = True
    return first


def test_connected_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(1000 + k, 1001 + k) for k in range(60)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == slow_components({x for link in links for x in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    draw = random.Random(2)
    texts: list[str | None] = [None, "", "one two", "ONE, two", "one three"]
    for size in (30, 120, 400):
        base = [f"w{draw.randrange(5000)}" for _ in range(size)]
        texts += [edited(base, draw.randrange(4), draw) for _ in range(14)] + [" ".join(base)] * 3
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert len(rows) == len(texts)

    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        if words := tuple(normalised_words(text)):
            first.setdefault(words, i)
    sets = {i: {words[k : k + 5] for k in range(max(1, len(words) - 4))} for words, i in first.items()}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(links) > 50
    classes = slow_components(range(len(texts)), links)
    for i, text in enumerate(texts):
        own = first.get(tuple(normalised_words(text)), i)
        assert rows[i].class_id == classes[own]
        assert rows[i].n_links == sum(own in link for link in links)


@pytest.mark.parametrize("block_rows", [4096, 9])
def test_embedding_links_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(4)
    base = draw.standard_normal((6, 24))
    vectors = [(base[k % 6] + 0.07 * (k % 5) * draw.standard_normal(24)).astype(np.float32).tolist() for k in range(40)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [float("inf")] + [0.0] * 23]
    rows = [(k, v, 1) for k, v in enumerate([*vectors, *odd])]
    found = embedding_duplicates.embedding_classes(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")).collect()
    unit = np.array(vectors, dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    alike = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in zip(*np.nonzero(alike), strict=True) if a < b]
    classes = slow_components(range(len(rows)), links)
    assert {r.vec_id: r.component_id for r in found} == classes
    assert {r.vec_id: r.n_links for r in found} == {k: int(alike[k].sum()) - 1 if k < len(vectors) else 0 for k in range(len(rows))}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_source_targets_share_out_everything(spark):
    sizes = [("0a", 100), ("0b", 1), ("0c", 1000), ("0d", 0), ("1", 50)]
    rows = source_mixing.source_targets(spark.createDataFrame(sizes, "source_key string, source_size long")).collect()
    target = {r.source_key: r.target for r in rows}
    # 5 + 2 + 1 + 5 + 2 shares: b, d, a and the null source are full at three times their size.
    assert target == pytest.approx({"0a": 300, "0b": 3, "0c": 698, "0d": 0, "1": 150})


def test_mix_meets_its_targets_and_agrees_with_itself(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "ROWS_PER_RANGE", 8)
    rows = [(k, "w " * (k % 9), [None, "a", "b", "a"][k % 4]) for k in range(400)] + [(1000, None, "b"), (1001, "x", None)]
    docs = spark.createDataFrame(rows, DOCS + ", source string").withColumn("size", F.lit("clash"))
    mixed = source_mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 3 * r.size and r.taken == r.repeats * r.size for r in mixed)
    for target in {r.target for r in mixed}:
        assert abs(sum(r.taken for r in mixed if r.target == target) - target) <= 4.5
    again = source_mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mixed))
    kept = {r.doc_id: r.repeats for r in source_mixing.mixed_documents(docs).collect()}
    assert kept == {r.doc_id: r.repeats for r in mixed if r.repeats}


def test_surrogates_are_distinct_consistent_and_in_format(spark):
    # The persons and their data are made up for the test.
    text = "Mr. John Smith and Mrs Ann Smith, j.smith@mail.example or J.Smith@mail.example, +1 (724) 555-7058, 724-555-7058, 4111 1111 1111 1111, 10.1.2.3."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no data"), (4, "no data"), (5, "at 10.1.2.3")], DOCS)
    rows = surrogates.replace_personal_data(docs, "key").collect()
    new = {r.doc_id: r.text for r in rows}
    assert len(rows) == 6 and (new[2], new[3], new[4]) == (None, "", "no data")
    for original in ("John", "Ann ", "Smith", "mail", "555", "1111", "10.1.2.3"):
        assert original not in new[1]
    ip = new[5].removeprefix("at ")
    assert new[1].endswith(f"{ip}.")
    family = new[1].split()[2]
    assert new[1].split()[6].rstrip(",") == family
    assert new[1].split()[1] in surrogates.GIVEN["latin", "male"] and new[1].split()[5] in surrogates.GIVEN["latin", "female"]
    first, second = new[1].split(", ")[2:4]
    assert first.startswith("+1 (") and "".join(filter(str.isdigit, first))[1:] == "".join(filter(str.isdigit, second))


def test_surrogates_that_collide_are_drawn_again(spark, monkeypatch):
    # With two digits, half of all surrogates are taken at first.
    entities = spark.createDataFrame([("ssn", f"{k:02}") for k in range(40)], "kind string, identity string")
    rows = surrogates.assign_surrogates(entities, "key").collect()
    drawn = {r.surrogate for r in rows}
    assert len(rows) == len(drawn) == 40 and drawn.isdisjoint({r.identity for r in rows})


def test_personal_data_in_many_forms(spark):
    # The numbers, addresses and persons are made up for the test.
    forms = ["+14155550123", "4155550123", "+33 1 23 45 67 89", "01 23 45 67 89", "+49 30 12345678", "030 12345678", "(415) 555-0123"]
    forms += ["378282246310005", "3782 822463 10005", "4222222222222", "6304000000000000000", "4111-1111-1111-1111", "123-45-6789"]
    forms += ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334", "fe80::1", "10.1.2.3"]
    harmless = ["1234567890123", "0.4155550123", "1700000000", "12:30:45", "std::move", "2024-05-06", "Smithson Carpenter"]
    rows = [(k, f"see {x} now") for k, x in enumerate(forms + harmless)]
    rows += [(100, "Mrs. Ann Carpenter came. Ann Carpenter sat; Carpenter's dog and Carpenters too, 1234567890123.")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").collect()}
    new = {x: found[k].text[4:-4] for k, x in enumerate(forms + harmless)}
    assert [x for x in forms if new[x] == x or found[forms.index(x)].n_replaced != 1] == []
    assert [x for x in harmless if new[x] != x] == []
    assert new["+14155550123"] == "+1" + new["4155550123"]
    assert new["+33 1 23 45 67 89"].replace(" ", "")[3:] == new["01 23 45 67 89"].replace(" ", "")[1:]
    assert new[forms[13]] == new[forms[14]]
    given, family = found[100].text.split()[1:3]
    assert found[100].text == f"Mrs. {given} {family} came. {given} {family} sat; {family}'s dog and Carpenters too, 1234567890123."
    assert found[100].n_replaced == 3


def test_persons_of_one_family_name_stay_apart(spark):
    # The persons are made up for the test.
    given = [f"{a}{b}" for a in ("Al", "Be", "Co", "Du", "Em") for b in ("ba", "do", "fi", "ko", "lu", "ma")]
    docs = spark.createDataFrame([(k, f"Mr. {name} Smith") for k, name in enumerate(given)] + [(99, "Mr. Smith")], DOCS)
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(set(new.values())) == len(given) + 1
    assert {text.split()[-1] for text in new.values()} == {new[99].split()[-1]}


def test_there_are_names_for_any_number_of_families(spark, monkeypatch):
    # With two different syllables there are 16 names of four.
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "do"])
    entities = spark.createDataFrame([("name", f"family{k}") for k in range(20)], "kind string, identity string")
    assert len({r.surrogate for r in surrogates.assign_surrogates(entities, "key").collect()}) == 20


CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs string"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, k, f"c{k}", "add", '{"b": 2,  "a": 1}', f"c{k - 1}" if k else None) for k in range(9)]
    calls += [(2, 1, "x", "add", '{"a": "1"}', "y"), (2, 2, "y", "add", "no json", "x"), (3, 5, "r", "sub", "{}", None)]
    calls += [(3, 1, "r", "add", '{"a": 1, "z": 1}', None), (None, 1, "n", "add", "{}", None)]
    results = [(1, 3, "c2", "three"), (1, 9, "c2", "later"), (4, 1, "c0", "alone")]
    tools = spark.createDataFrame([("add", {"a": "integer", "b": "number"}, ["a"])], "name string, fields map<string,string>, required array<string>")
    rows = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), tools
    ).collect()
    got = {(r.conv_id, r.call_id): r for r in rows if r.occurrence == 1}
    assert len(got) == 14
    again = {(r.conv_id, r.call_id, r.occurrence): (r.turn, r.status, r.problem) for r in rows if r.occurrence > 1}
    assert again == {(1, "c2", 2): (9, "no_call", None), (3, "r", 2): (5, "no_result", "unknown tool")}
    assert [got[1, f"c{k}"].step for k in range(9)] == list(range(9))
    assert got[1, "c2"].message == '{"arguments":{"a":1,"b":2},"id":"c2","name":"add","result":"three"}'
    assert (got[1, "c2"].status, got[1, "c2"].n_results, got[1, "c1"].status) == ("linked", 2, "no_result")
    assert (got[2, "x"].status, got[2, "x"].problem) == ("circular", "wrong type: a")
    assert got[2, "y"].problem == "arguments are not an object"
    assert (got[3, "r"].n_calls, got[3, "r"].turn, got[3, "r"].problem) == (2, 1, "unknown: z")
    assert (got[4, "c0"].status, got[4, "c0"].message) == ("no_call", None)
    assert got[None, "n"].problem == "missing: a"


def test_repeated_call_ids_keep_every_call_and_its_result(spark):
    # The calls are made up for the test.  The call of turn 3 was never answered; those of turn 7 were made together.
    calls = [(1, turn, "x", "add", f'{{"a":{a}}}', "x" if turn > 1 else None) for turn, a in ((1, 1), (3, 2), (5, 3), (7, 4), (7, 5))]
    calls += [(None, 1, "x", "add", '{"a":6}', None), (None, 1, "x", "add", '{"a":7}', None), (2, 1, None, "add", '{"a":8}', None)]
    results = [(1, 2, "x", "one"), (1, 6, "x", "three"), (1, 8, "x", "four"), (1, 9, "x", "five"), (None, 2, "x", "lost"), (None, 3, "x", "too")]
    tools = spark.createDataFrame([("add", {"a": "integer"}, ["a"])], "name string, fields map<string,string>, required array<string>")
    rows = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), tools
    ).collect()
    told = {json.loads(r.message)["arguments"]["a"]: json.loads(r.message).get("result") for r in rows if r.message}
    assert told == {1: "one", 2: None, 3: "three", 4: "four", 5: "five", 6: None, 7: None, 8: None}
    assert sum(r.status == "no_call" for r in rows) == 2 and len(rows) == 10
    assert [r.step for r in sorted(rows, key=lambda r: r.occurrence) if r.conv_id == 1] == [0, 1, 2, 3, 3]


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root):
    # Made-up rows: nulls in every column, an empty and a very long text, repeated rows, and extra columns with clashing names.
    rows = [(1, "the house and the garden of that man", "en", "s"), (2, None, None, None), (None, "the man of the house", "en", None)]
    rows += [(3, "", "en", "s"), (4, "the garden and the man " * 20_000, "en", "t"), (4, "the garden and the man " * 20_000, "en", "t")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, source string").withColumns(
        {name: F.lit("x") for name in ("node", "size", "key", "repeats", "group", "text_key", "class_id")}
    )
    for data in (docs, docs.limit(0)):
        names = data.columns
        for _, stage in corpus_pipeline.STAGES:
            data = stage(spark, data, f"{data_root}/sf0.001").persist()
            assert sorted(data.columns) == sorted(names)
        assert data.where("text is null or text = ''").isEmpty()
