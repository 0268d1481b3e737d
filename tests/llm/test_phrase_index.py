"""Benchmark phrases in documents against a search over every window in plain Python."""

import random
import re

import pytest

from dealerlake.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window):
    phrases = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[k : k + window]), set()).add(item)
    out = {}
    for key, text in docs:
        w, hit, found = words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(w) - size + 1):
                if (p := tuple(w[k : k + size])) in phrases:
                    hit |= {*range(k, k + size)}
                    found |= phrases[p]
        out[key] = len(w), len(hit), sorted(str(i) for i in found if i is not None)
    return out


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_hits_equal_a_search_of_every_window(spark, block_bytes):
    rng = random.Random(7)
    text = lambda n, words="the a of in Été 12 x".split(): "".join(rng.choice(words) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(3, 12))) for i in range(12)] + [(3, "the a"), (None, "of of x"), (50, None), (51, "!!"), (52, "ÉTÉ")]
    docs = [(i, text(rng.randint(0, 60), "the a of in Été 12 x y the".split())) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "..."), (903, docs[0][1]), (904, "z ".join(t or "" for _, t in items)), (905, "the a " * 4000)]
    got = phrase_index.with_hits(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"), 5, block_bytes)
    rows = got.collect()
    assert {r.doc_id: (r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in rows} == by_hand(docs, items, 5)
    assert all(sum(s.stop - s.start for s in r.hits.spans) == r.hits.n_hit for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert phrase_index.with_hits(docs, none).first().hits.n_hit == 0
    assert phrase_index.with_hits(docs.limit(0), none).count() == 0
