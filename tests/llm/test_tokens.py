"""Byte-level BPE, token shards and fingerprints against the tokenizer libraries and plain Python."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealerlake.llm import byte_bpe, quartile_digest, token_shards

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "'", "'s", "x's're''ll", "a  b\n\n c", "é日本🙂!! ٣", "ab" * 3000, "!" * 2000, " " * 999, "The same.", "The same."]


def test_byte_bpe_equals_the_library_and_round_trips(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    codec = byte_bpe.codec(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "'", "s", "t", "re", "ll", "'ve", "a", "é", "1", "²", "!", "　", "日", "🙂", "\r\n"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    ids, begins = codec.encode(pa.array(texts))
    for k, text in enumerate(texts):
        own = ids[begins[k] : begins[k + 1]]
        assert own.tolist() == library.encode_ordinary(text), text[:50]
        assert codec.decode(own)[0].tobytes() == text.encode()


def test_byte_bpe_columns(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "id int, text string, ids string")
    out = df.withColumn("ids", byte_bpe.encode(F.col("text"), path)).withColumn("back", byte_bpe.decode(F.col("ids"), path))
    both = df.select(byte_bpe.round_trip(F.col("text"), path).alias("r")).select("r.ids", "r.decoded")
    assert both.exceptAll(out.select("ids", "back")).count() == 0
    rows = out.orderBy("id").collect()
    assert [bytes(r.back).decode() for r in rows] == [t or "" for t in ODD_TEXTS]
    assert out.limit(0).count() == 0


def test_text_ids_equal_the_library_with_and_without_marks(tokenizers):
    library = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    library.encode_special_tokens = True
    plain = [t or "" for t in ODD_TEXTS] + ["It's 42\tDon't", "<|endoftext|> e\u0301 \u0301x"]
    for texts in (plain, [*plain, "a\0 \0b"], ["\0"], [""]):
        ids, begins = token_shards.text_ids(pa.array(["skipped", *texts])[1:], library)
        got = [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_shards_read_back_and_find_keys(spark, tokenizers, tmp_path, monkeypatch):
    path, out = os.path.join(tokenizers, "word_bpe_49k.json"), str(tmp_path / "shards")
    keys = [None, 7, 7, -3, 2**40, *range(100, 108)]
    df = spark.createDataFrame(list(zip(keys, ODD_TEXTS)), "doc_id long, text string")
    token_shards.write_shards(df, out, path, 1)
    rows = sorted(token_shards.read_documents(spark, out).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    want = {(k, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for k, t in zip(keys, ODD_TEXTS)}
    assert {(r.doc_id, r.ids_crc32) for r in rows} == want
    asked = spark.createDataFrame([(7,), (8,), (2**40,), (None,)], "doc_id long")
    assert sorted(r.doc_id for r in token_shards.lookup(spark, out, asked).collect()) == [7, 7, 2**40]
    empty = str(tmp_path / "none")
    token_shards.write_shards(df.limit(0), empty, path, 1)
    assert token_shards.read_documents(spark, empty).count() == 0


def test_minimal_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    sizes, bits = token_shards.build_index(keys)
    assert sorted(token_shards.find_slots(keys, sizes, bits)) == list(range(len(keys)))


def test_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeionrstl", k=rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(300)) for _ in range(20)]
    rows = [(i, t, t[:1300] + texts[i - 1][:500]) for i, t in enumerate(texts)] + [(99, None, ""), (100, None, "x" * 9)]
    df = spark.createDataFrame(rows, "id int, text string, edited string")
    prints = df.select("id", *(quartile_digest.fingerprint(F.col(c)).alias(c) for c in ("text", "edited")))
    got = {r.id: r for r in prints.withColumn("near", quartile_digest.likeness(F.col("text"), F.col("edited"))).collect()}
    assert got[99].near == 1.0 and 0 <= got[100].near < 1
    far = prints.alias("a").join(prints.alias("b"), F.expr("a.id = b.id + 1 and a.id < 20"))
    far = [r[0] for r in far.select(quartile_digest.likeness(F.col("a.text"), F.col("b.text"))).collect()]
    assert min(got[i].near for i in range(20)) > max(far)


def test_following_row_wraps_and_crosses_parts(spark):
    ids = [*range(0, 300, 3), 6, None]
    df = spark.createDataFrame([(i, f"t{n}") for n, i in enumerate(ids)], "id long, text string")
    for per_part in (10, 1000):
        rows = quartile_digest.with_following(df, "id", ["text"], rows_per_part=per_part).collect()
        order = sorted(zip(ids, [f"t{n}" for n in range(len(ids))]), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
        want = {t: order[(k + 1) % len(order)][1] for k, (_, t) in enumerate(order)}
        assert {r.text: r.next_text for r in rows} == want
    assert quartile_digest.with_following(df.limit(0), "id", ["text"]).count() == 0
