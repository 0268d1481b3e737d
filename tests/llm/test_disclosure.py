"""Personal data spans against Python's regular expressions. All addresses and numbers are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from dealerlake.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_equal_plain_expressions(spark):
    rng = random.Random(2)
    parts = ["a", "é🙂", "@", ".", "-", " ", "+", "(", "1", "23", "255", "256", "0007", "_", "b.c", "x@y.zz", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 123-4567", "10.0.0.1"]
    texts = [None, "", "9" * 20_000, "1-" * 5000, "a" * 30_000, "x@" + "a." * 5000 + "b", "a@b.c_d@e.f", "x@y.zz " * 2000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for r in df.withColumn("base", disclosure.base_spans(F.col("text"))).collect():
        assert [(s.kind, s.start, s.stop) for s in r.base] == by_hand(r.text), r.text[:80]


def test_terms_that_give_an_entity_away(spark, tmp_path):
    rng = random.Random(1)
    fill = lambda n: " ".join(rng.choice("stone river green walks under table every night".split()) for _ in range(n))
    docs = [(i, fill(30)) for i in range(900)]
    docs += [(1000 + i, f"{fill(5)} Quillfeather +1 555 010 7788 {fill(5)}") for i in range(5)]
    docs += [(2000 + i, f"copy Brindlewick m.b@example.com {docs[0][1]}") for i in range(5)] + [(1000, docs[900][1]), (None, None), (7, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = disclosure.with_spans(df, str(tmp_path / "near")).withColumn("safe", disclosure.redact(F.col("text"), F.concat("base", "terms"))).collect()
    assert len(rows) == len(docs)
    for r in rows:
        named = r.doc_id is not None and 1000 <= r.doc_id < 2000
        assert [s.value for s in r.terms] == (["quillfeather"] if named else []), r
        if named:  # a copy in many documents is one text, so its words prove nothing
            assert "[TERM] [PHONE] " in r.safe and "555" not in r.safe
        elif r.doc_id is None or r.doc_id < 2000:
            assert r.safe == r.text
    assert disclosure.with_spans(df.limit(0), str(tmp_path / "none")).count() == 0


def test_a_short_name_of_a_rare_entity_is_marked_at_all_its_places(spark, tmp_path):
    """Names and addresses are made up for the test."""
    rng = random.Random(4)
    fill = lambda n: " ".join(rng.choice("stone river green walks under table every night".split()) for _ in range(n))
    docs = [(i, fill(30)) for i in range(900)] + [(None, f"Li {fill(40)} li@example.com, {fill(40)} LI."), (None, f"{fill(50)} li@example.com {fill(40)} Li"), (1, f"{fill(9)} (Li) {fill(9)} Lin Li")]
    rows = disclosure.with_spans(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path / "far")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert [(s.start, s.stop) for s in r.terms] == [m.span() for m in re.finditer(r"(?i)\bli\b(?!@)", r.text)], r
