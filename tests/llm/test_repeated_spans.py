"""Removal of repeated strings against a search of every string in plain Python."""

import random

import numpy as np
import pytest

from dealerlake.llm.repeated_spans import LENGTH, without_repeats
from dealerlake.llm.suffix_sort import suffix_array


def by_hand(docs):
    texts = [((i if i is not None else -(2**63)), (t or "").encode()) for i, t in docs]
    first = {}
    for key, data in texts:
        for k in range(len(data) - LENGTH + 1):
            s = data[k : k + LENGTH]
            first[s] = min(first.get(s, key), key)
    out = []
    for (i, _), (key, data) in zip(docs, texts):
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - LENGTH + 1):
            if first[data[k : k + LENGTH]] < key:
                gone[k : k + LENGTH] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
        out.append((i, bytes(np.frombuffer(data, np.uint8)[~gone]), edges))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes", [8_000_000, 4000])
def test_removed_bytes_equal_a_search_of_every_string(spark, tmp_path, part_bytes):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abé \n.") for _ in range(n))
    passages = [text(n) for n in (30, 48, 49, 50, 51, 90, 400)] + ["x" * 70, "xy" * 60]
    docs = [(i, "".join(rng.choice([text(rng.randint(0, 40)), rng.choice(passages)]) for _ in range(rng.randint(0, 8)))) for i in rng.sample(range(1000), 120)]
    docs += [(5000, docs[3][1]), (-7, passages[6][:300]), (5001, None), (5002, ""), (None, passages[5]), (5003, "z" * 50), (5004, "z" * 5000), (5000, docs[4][1] + passages[6]), docs[9]]
    got = without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path / f"spans-{part_bytes}"), part_bytes).collect()
    assert sorted(((r.doc_id, bytes(r.kept), [[s.start, s.stop] for s in r.removed]) for r in got), key=str) == by_hand(docs)


def test_no_documents(spark, tmp_path):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "spans-none")).count() == 0


def test_suffix_array_equals_plain_sorting():
    rng = random.Random(1)
    for _ in range(500):
        a = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(np.array(a), 6).tolist() == sorted(range(len(a)), key=lambda i: a[i:])
