"""Token alignment against a plain merge of both token sequences."""

from __future__ import annotations

import functools
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from recordflow.llm import token_alignment as ta

ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "Line one\r\n\tline two\n\n", "naïve café — 東京 😀😀", "<|endoftext|> <s> </s>",
    "x" * 3000, "\x00\x7f", "a▁b", "é ﬁ ‍", "1234567890" * 30, "aeiou " * 500, "=" * 999 + "-" * 501,
]


@pytest.fixture(scope="module")
def models():
    return ta.read_model("byte_bpe_50k.json"), ta.read_model("piece_bpe_32k.model")


@functools.cache
def libraries(models):
    first = tokenizers.Tokenizer.from_str(models[0].decode())
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_proto=models[1])


def slow_groups(models, text):
    """Groups of one text by walking both sequences token by token, encoded by the files' own libraries."""
    if not text:
        return []
    first, second = libraries(models)
    symbols = ta.byte_symbols()
    a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
        for i in second.encode(text)
    ]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
        return []
    groups, own_a, own_b, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b:
            own_a.append(a[0][0])
            at_a += len(a.pop(0)[1])
        else:
            own_b.append(b[0][0])
            at_b += len(b.pop(0)[1])
        if at_a == at_b and own_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def slow_report(models, texts):
    groups = [slow_groups(models, text) for text in texts]
    links = [Counter((a, b) for own_a, own_b in g for a in own_a for b in own_b) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    best: dict[int, int] = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    rows = []
    for g, found in zip(groups, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
            sum(n for pair, n in found.items() if documents[pair] == best[pair[0]]),
            sum(n * documents[pair] for pair, n in found.items()),
        ))
    return rows


def some_texts():
    draw = random.Random(5)
    characters = ["a", "e", "th", "ing", " ", "  ", "\n", "Z", "é", "ß", "中", "😀", "9", "=", "==", "'s", ".", "\t"]
    return ODD_TEXTS + ["".join(draw.choices(characters, k=draw.randrange(1, 200))) for _ in range(60)]


def test_groups_of_single_texts(models):
    align = ta.Aligner(*models)
    for text in some_texts():
        assert align.groups(text) == slow_groups(models, text), text


def test_pieces_of_any_size_give_the_same_groups():
    draw = random.Random(6)
    for _ in range(200):
        last = draw.randrange(1, 60)
        a, b = (np.array(sorted({*draw.choices(range(1, last + 1), k=draw.randrange(1, 40)), last})) for _ in range(2))
        shared = np.intersect1d(a, b)
        wanted = (np.searchsorted(a, shared) + 1).tolist(), (np.searchsorted(b, shared) + 1).tolist()
        for work in (1, 2, 3, 7, 1000):
            assert tuple(x.tolist() for x in ta.group_bounds(a, b, work)) == wanted
            cut_a, cut_b = ta.path_cuts(a, b, work)
            assert set(np.diff(cut_a + cut_b)[:-1]) <= {work}


@pytest.mark.parametrize("common_pairs", [ta.COMMON_PAIRS, 20, 0])
def test_report_equals_a_plain_merge(spark, models, common_pairs, monkeypatch):
    monkeypatch.setattr(ta, "PLAIN_LINKS", 8)
    texts = some_texts() + ["the same text"] * 5
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a string")
    found = ta.link_quality(docs, *models, common_pairs=common_pairs)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    got = sorted((r["doc_id"], *(r[c] for c in columns)) for r in found.collect())
    assert got == sorted((k // 2, *row) for k, row in enumerate(slow_report(models, texts)))


def test_empty_table(spark, models):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.link_quality(docs, *models).collect() == []
