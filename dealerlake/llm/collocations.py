"""Mines frequent phrases of neighbouring words, and scores how much more often their parts meet than by chance.

Texts are cut into pieces at punctuation and line ends, and pieces into words; A-Z count as a-z. The
places of all words are a relation sorted by piece and position, stored in blocks. Phrases grow by one
word a turn:

1. Phrases are counted in each block, then over all blocks.
2. A semi-join with the frequent ones tells each block which of its phrases to keep; the places of
   all others leave the relation. A phrase can't be frequent unless its parts are.
3. The relation is merge-joined with itself by piece and adjacent position: where a phrase is followed
   by one that starts a word later, both make up the next longer phrase.

So a block never needs more than its own phrases, and the frequent ones never meet in one place.

Everything is counted per language; null languages count as ``und``. Null, empty and word-less texts have
no phrases. Repeated rows and copies count as often as they stand there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import TableStore
from .arrays import byte_sizes, chunks, text_bytes, whole

#: Bytes of text in a block, about; a longer text is a block of its own.
BLOCK_BYTES = 4_000_000
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Each block is one row of places, and a row for each of its phrases.
RELATION = "block long, lang string, steps binary, numbers binary, size int, k int, phrase string, own long"
PLACES, PHRASES = ["block", "lang", "steps", "numbers", "size"], ["block", "lang", "k", "phrase", "own"]
_ARROW = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("steps", pa.binary()), ("numbers", pa.binary()), ("size", pa.int32()),
    ("k", pa.int32()), ("phrase", pa.string()), ("own", pa.int64())])
#: Frequent phrases are broadcast up to so many bytes of text, and joined by a shuffle beyond that.
BROADCAST_BYTES = 8_000_000
#: Phrases handed to Spark at a time.
ROWS = 50_000


def _block(block: int, lang: str, at: np.ndarray, phrase: np.ndarray, phrases: pa.Array) -> Iterator[pa.RecordBatch]:
    """The sorted places with the number of the phrase at each, then all phrases (number k) with their counts.

    Places are stored as steps from one to the next, and all steps of more than one as two: what counts is
    whether places are neighbours. Phrase numbers take as few bytes as the largest one needs.
    """

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        columns |= {"block": pa.repeat(pa.scalar(block, pa.int64()), n), "lang": pa.repeat(pa.scalar(lang, pa.string()), n)}
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in _ARROW], schema=_ARROW)

    steps = np.minimum(np.diff(at, prepend=-1), 2).astype(np.uint8)
    numbers = phrase.astype(np.min_scalar_type(len(phrases)))
    yield rows(1, steps=pa.array([steps.tobytes()], pa.binary()), numbers=pa.array([numbers.tobytes()], pa.binary()), size=pa.array([len(phrases)], pa.int32()))
    counts = np.bincount(phrase, minlength=len(phrases))
    for k in range(0, len(phrases), ROWS):
        own = counts[k : k + ROWS]
        yield rows(len(own), k=pa.array(np.arange(k, k + len(own)), pa.int32()), phrase=phrases[k : k + ROWS], own=pa.array(own, pa.int64()))


def _block_numbers() -> Iterator[int]:
    """Numbers for the blocks that one task makes, which no other task of its stage has."""
    return count(TaskContext.get().partitionId() << 32)


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Places of all words, their numbers, and the distinct words. Neighbours in a piece have places that differ by one."""
    data, begins = text_bytes(texts)
    kind, lower = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    kind[list(BLANKS)], kind[list(PIECE_ENDS)] = 1, 2
    lower[65:91] += 32
    of = kind[data]
    inside = np.concatenate([[False], of == 0, [False]])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = begins[(begins > 0) & (begins < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    opens[cut] = closes[cut - 1] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # A piece ends at its punctuation or with its text.
    breaks = np.concatenate([np.flatnonzero(of == 2), begins[1:-1]])
    piece = np.searchsorted(np.sort(breaks), start, "right")
    at = np.arange(len(start)) + np.cumsum(np.diff(piece, prepend=0) > 0)
    letters = lower[data[inside[1:-1]]]
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    return at, coded.indices.to_numpy(), pc.cast(coded.dictionary, pa.string())


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words, from rows of language and text."""
    numbers = _block_numbers()

    def blocks(lang: str, held: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        texts = pa.concat_arrays(held)
        for a, b in chunks(byte_sizes(texts), BLOCK_BYTES):
            at, word, words = word_places(texts[a:b])
            if len(at):
                yield from _block(next(numbers), lang, at, word, words)

    held: dict[str, list[pa.Array]] = {}
    size = 0
    for batch in batches:
        langs = pc.fill_null(batch.column(0), "und")
        for lang in pc.unique(langs).to_pylist():
            texts = whole(batch.column(1).filter(pc.equal(langs, lang)))
            held.setdefault(lang, []).append(texts)
            size += texts.nbytes
        if size >= 2 * BLOCK_BYTES:
            for lang, texts in held.items():
                yield from blocks(lang, texts)
            held, size = {}, 0
    for lang, texts in held.items():
        yield from blocks(lang, texts)


def joined(at: np.ndarray, phrase: np.ndarray, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The relation of the next longer phrases: every place whose next place in the piece has a phrase too."""
    first = np.flatnonzero(at[1:] == at[:-1] + 1)
    pair, phrase_of = np.unique(phrase[first].astype(np.int64) * len(phrases) + phrase[first + 1], return_inverse=True)
    last = pc.replace_substring_regex(phrases, r"^(?s:.*) ", "")
    longer = pc.binary_join_element_wise(phrases.take(pa.array(pair // len(phrases))), last.take(pa.array(pair % len(phrases))), " ")
    return at[first], phrase_of, longer


def _longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The next longer relation, from rows of language, steps, phrase numbers, number of phrases, and those to keep."""
    blocks = _block_numbers()
    for batch in batches:
        for row in range(batch.num_rows):
            lang, steps, phrase, size, kept = (batch.column(k)[row] for k in range(5))
            at = np.cumsum(np.frombuffer(steps.as_buffer(), np.uint8), dtype=np.int32)
            phrase = np.frombuffer(phrase.as_buffer(), np.min_scalar_type(size.as_py()))
            numbers, phrases = kept.values.flatten()
            number = np.full(size.as_py(), -1, np.int32)
            number[numbers.to_numpy()] = np.arange(len(numbers), dtype=np.int32)
            phrase = number[phrase]
            at, phrase, longer = joined(at[phrase >= 0], phrase[phrase >= 0], phrases)
            if len(at):
                yield from _block(next(blocks), lang.as_py(), at, phrase, longer)


def _sent_if_small(frequent: DataFrame) -> DataFrame:
    """The stored phrases, marked for broadcasting if their measured size allows it."""
    size = frequent.agg(F.sum(F.octet_length("phrase") + F.octet_length("lang") + 16)).first()[0] or 0
    return F.broadcast(frequent) if size <= BROADCAST_BYTES else frequent


def frequent_phrases(docs: DataFrame, path: str, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and the number of words per language.

    Returns (lang, words, phrase, f) and (lang, n). ``path`` is a new folder for the relations.
    """
    store = TableStore(docs.sparkSession, path)
    relation = store.write("places1", docs.select(F.col("lang").cast("string").alias("lang"), "text").mapInArrow(_words, RELATION))
    totals = relation.groupBy("lang").agg(F.sum("own").alias("n"))
    found = None
    for words in range(1, longest + 1):
        phrases = relation.where("k is not null").select(*PHRASES)
        frequent = phrases.groupBy("lang", "phrase").agg(F.sum("own").alias("f")).where(F.col("f") >= least)
        frequent = store.write(f"phrases{words}", frequent.select("lang", F.lit(words).alias("words"), "phrase", "f"))
        found = frequent if found is None else found.unionByName(frequent)
        if words < longest:
            kept = phrases.join(_sent_if_small(frequent), ["lang", "phrase"], "left_semi").groupBy("block").agg(F.collect_list(F.struct("k", "phrase")).alias("kept"))
            places = relation.where("steps is not null").select(*PLACES)
            relation = store.write(f"places{words + 1}", places.join(kept, "block").drop("block").mapInArrow(_longer, RELATION))
    return found, totals


def _part(first: F.Column, last: F.Column) -> F.Column:
    """Words ``first`` to ``last`` (from 1) of a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def scored(found: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two or more words with ``a`` (their count), ``l``, ``r``, ``n`` and ``score`` of their weakest cut.

    The score is floor(1000 * a * n / (l * r)) for the counts l and r of the parts before and after the cut.
    """
    counts = found.select("lang", "phrase", "f")
    cuts = found.where("words > 1").withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select("lang", "words", "phrase", F.col("f").alias("a"), "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = cuts.join(totals, "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    # Whole-number division of decimals: products may pass 64 bits.
    cuts = cuts.withColumn("over", wide("a") * 1000 * wide("n")).withColumn("under", wide("l") * wide("r")).withColumn("score", F.expr("over div under"))
    weakest = cuts.groupBy("lang", "words", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("w"))
    return weakest.select("lang", "words", "phrase", *(F.col(f"w.{c}").alias(c) for c in ("a", "l", "r", "n", "score")))


def without_contained(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that stand nowhere but in one longer phrase of the table."""
    inner = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), "
        "s -> array_join(slice(split(phrase, ' '), s, m), ' '))))")).alias("phrase"), )
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")


def collocations(docs: DataFrame, path: str, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by score: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has ``lang`` and ``text``; ``path`` is a new folder. Ties go to the more frequent, then the smaller phrase.
    """
    phrases = without_contained(scored(*frequent_phrases(docs, path, least, longest)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
