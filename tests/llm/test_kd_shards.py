"""The k-d tree's shards: near-equal bytes, gapless slots, and equal to a plain recursive split."""

import uuid
import zlib

import pytest

from dealerlake.llm import kd_shards as K
from dealerlake.storage import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def deal(spark, rows, **how):
    return K.deal(documents(spark, rows).repartition(5), f"{shared_root(spark)}/kd-{uuid.uuid4().hex}", **how).toPandas()


def many(n=400):
    texts = ["é" * (7 * k % 90) + "x" * (k % 11) for k in range(n)]
    return [(k, t, "abcd"[k % 4] if k % 9 else None, f"src{k % 13}" if k % 7 else None, len(t)) for k, t in enumerate(texts)]


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rows = many()
    found = deal(spark, rows, shards=8)
    assert sorted(found.doc_id) == [r[0] for r in rows]
    text = {r[0]: r[1].encode() for r in rows}
    assert all(s == len(text[d]) + 1 and c == zlib.crc32(text[d]) for d, s, c in zip(found.doc_id, found["size"], found.text_crc32))
    sizes = found.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(8)) and sizes.max() - sizes.min() <= 3 * found["size"].max()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_first_cut_is_the_weighted_median_of_the_widest_dimension(spark):
    rows = [(k, "x" * (k % 17), "en", "s", k * k) for k in range(101)]
    found = deal(spark, rows, shards=2, dimensions=["n_chars"])
    total, before, expected = sum(len(r[1]) + 1 for r in rows), 0, {}
    for doc_id, text, *_ in rows:
        expected[doc_id] = int(2 * before + len(text) + 1 > total)
        before += len(text) + 1
    assert dict(zip(found.doc_id, found.shard)) == expected


def test_copies_may_be_most_of_the_rows(spark):
    rows = [(k, "the same text", "en", "s", 13) for k in range(200)] + [(1000 + k, "other %d" % k, "fr", "t", 7) for k in range(50)]
    sizes = deal(spark, rows, shards=8).groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 3 * 14


def test_target_bytes_and_odd_numbers_of_shards(spark):
    rows = many(300)
    total = sum(len(r[1].encode()) + 1 for r in rows)
    sizes = deal(spark, rows, target_bytes=-(-total // 5)).groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 3 * 200


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)], [(1, "", "en", "s", 0)] * 3 + [(None, "a", None, None, None)] * 2])
def test_odd_tables(spark, rows):
    found = deal(spark, rows, shards=8)
    assert len(found) == len(rows)
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))


def test_written_shards_hold_all_documents(spark):
    rows = many(60) + many(3)
    path = f"{shared_root(spark)}/kd-{uuid.uuid4().hex}"
    found = K.write_shards(documents(spark, rows), path, shards=4).toPandas()
    assert sorted(zip(found.doc_id, found.text)) == sorted((r[0], r[1]) for r in rows)
    assert set(found.shard) == set(range(4))
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))
