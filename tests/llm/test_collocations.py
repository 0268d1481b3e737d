"""Phrase mining against a brute-force count over small tables with odd rows."""

import random
import re
import uuid
from collections import Counter

from dealerlake.llm import collocations as C
from dealerlake.storage import shared_root


def brute_force(rows, least, longest, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *words), a in frequent.items():
        n = total[lang]
        inside = any(
            q[0] == lang and len(q) - 1 > len(words) and b >= a and any(list(q[k : k + len(words)]) == words for k in range(1, len(q) - len(words) + 1))
            for q, b in frequent.items())
        if not inside:
            cuts = [(1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])], n))
    return {(lang, rank, p.decode(), -a, l, r, n, -score) for lang, found in out.items() for rank, (score, a, p, l, r, n) in enumerate(sorted(found)[:top], 1)}


def mined(spark, rows, **how):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(5)
    return {tuple(r) for r in C.collocations(docs, f"{shared_root(spark)}/phrases-{uuid.uuid4().hex}", **how).collect()}


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "The", "new", "york", "times", "é", "Él", "a-b", "x y", "'", "of"]
    ends = [" ", " ", " ", " ", "\t ", ". ", ",", "\n", "\x0b", " ! "]
    text = lambda: "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))) + rng.choice(["", "new york times"])
    rows = [(rng.choice(["en", "en", "fr", None, ""]), text()) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " . "), ("fr", "one two three"), *[("de", "always the same words here and there")] * 12]
    for top, sent in ((2000, 8_000_000), (7, 0)):
        monkeypatch.setattr(C, "BROADCAST_BYTES", sent)
        assert mined(spark, rows, least=5, longest=5, top=top) == brute_force(rows, 5, 5, top)


def test_words_of_neighbouring_texts_do_not_meet(spark):
    rows = [("en", "left")] * 20 + [("en", "right")] * 20
    assert mined(spark, rows, least=2) == set()
    assert mined(spark, [], least=2) == set()
