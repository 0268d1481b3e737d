"""The n-gram join against all pairs in plain Python."""

import random

import pytest

from dealerlake.llm import ngram_join
from dealerlake.llm.components import connected_components


def grams(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block_texts", [2000, 7])
def test_classes_and_links_equal_all_pairs(spark, tmp_path, monkeypatch, block_texts):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block_texts)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "one two", "One two", "w1 w2 w3 w4 w5 w6 " * 2000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(rng.choice([1, 2, 25])):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    docs = list(enumerate(texts)) + [(8, texts[8]), (8, texts[20]), (None, texts[9])]
    rows = ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path / "join")).collect()
    sets = [grams(t, 5) for _, t in docs]
    links = [[j for j, b in enumerate(sets) if j != i and (a == b or len(a & b) >= 0.8 * len(a | b))] for i, a in enumerate(sets)]
    root = list(range(len(docs)))
    for _ in docs:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(docs))]
    key = lambda i: (i is not None, i or 0)
    first = {r: min((docs[i][0] for i in range(len(docs)) if root[i] == r), key=key) for r in set(root)}
    want = sorted(((docs[i][0], first[root[i]], len(links[i])) for i in range(len(docs))), key=str)
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in rows), key=str) == want


def test_no_documents(spark, tmp_path):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "join")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 > 1 - (1 - 0.8**rows) ** (bands - 1)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100, 103: 100}
