"""Finds personal data, and terms that give it away, with built-in functions only.

Base spans are e-mail addresses, IP addresses, card numbers and phone numbers, found per kind from
left to right without overlaps. Each distinct value is a protected entity. Then the corpus tells
how much a term (a word of any length outside base spans) discloses an entity: with what share of the
texts that have the term the entity comes along, and by how many bits the term raises the entity's
probability. Both are counted over whole texts, copies once. A term above both thresholds discloses
the entity if chance would hardly bring them together so often, given how many terms are tried; this
judges rare entities by the same measure as frequent ones. Such a term becomes a span of kind ``term``
at each of its places in every text, also where the entity itself is missing.

An entity in a single text gets no terms: all words that only this text has go along with it
equally, so nothing tells a name from the others.

``redact`` generalises spans to their kind. Null and empty texts have no spans. Rows with equal
ids and texts get equal spans; rows with a null id are documents like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run is tried from its start only, or from where the last match ended: long runs then take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

#: Share of the term's texts, and bits, from which on a term discloses an entity.
LEAST_SHARE, LEAST_BITS = 0.5, 6.0
#: Terms, in the whole corpus, that may by chance seem to disclose an entity.
CHANCE = 0.05

SPANS = "array<struct<start:int, stop:int, value:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Start, stop (code points, end exclusive) and value of every match of ``pattern``."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        stop = start + F.length(step["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), step["value"].alias("value"))
        return F.struct(stop.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    none = F.array().cast(SPANS)
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, first, add, lambda done: done["spans"])).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = lambda part: F.regexp_replace(part, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(short(p)) < 3) | ((F.length(short(p)) == 3) & (short(p) <= "255")))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """Kind, start, stop and value of all personal data in each text, by kind and start."""
    text = F.coalesce(text, F.lit(""))
    of_kind = lambda kind: F.transform(
        F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))
    return F.concat(*map(of_kind, PATTERNS))


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """``term``, in lower case, of all that disclose an entity. ``texts``: distinct texts as ``id``, ``entities`` and ``words``."""
    terms = lambda rows: rows.where("words <> ''").select("id", F.explode(F.array_distinct(F.split(F.lower("words"), " "))).alias("term"))
    total = max(texts.count(), 1)
    with_term = terms(texts).groupBy("term").agg(F.count("*").alias("with_term"))
    entities = texts.select("id", F.explode("entities").alias("entity"))
    with_entity = entities.groupBy("entity").agg(F.count("*").alias("with_entity"))
    # Neither a single text nor an entity in too many of them can reach the thresholds.
    entities = entities.join(with_entity.where((F.col("with_entity") > 1) & (F.col("with_entity") * 2**LEAST_BITS <= total)), "entity")
    most = entities.groupBy("id").agg(F.max("with_entity").alias("most"))
    # A term in more texts than this can't have the entity in a large enough share of them.
    rare = lambda most: (F.col("with_term") > 1) & (F.col("with_term") * LEAST_SHARE <= F.col(most))
    near = terms(texts.join(most.select("id"), "id", "left_semi")).join(with_term, "term").join(most, "id").where(rare("most")).drop("most")
    both = near.join(entities, "id").where(rare("with_entity")).groupBy("entity", "term", "with_term", "with_entity").agg(F.count("*").alias("both"))

    share, usual = F.col("both") / F.col("with_term"), F.col("with_entity") / F.lit(float(total))
    bits = F.log2(share / usual)
    # Chernoff's bound, in bits, on how rarely chance puts the entity into such a share of the term's texts.
    others = F.when(share < 1, (1 - share) * F.log2((1 - share) / (1 - usual))).otherwise(0.0)
    surprise = F.col("with_term") * (share * bits + others)
    telling = both.where((F.col("both") > 1) & (share >= LEAST_SHARE) & (bits >= LEAST_BITS)).withColumn("surprise", surprise)
    tried = with_term.agg(F.log2(F.count("*") / CHANCE).alias("tried"))
    return telling.join(F.broadcast(tried), F.col("surprise") >= F.col("tried")).select("term").distinct()


def with_spans(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``base`` and ``terms`` spans; ``path`` is a new shared folder."""
    spark, text, id_ = docs.sparkSession, F.coalesce("text", F.lit("")), F.md5(F.col("text").cast("binary"))
    base = docs.select(id_.alias("id"), text.alias("text"), base_spans(F.col("text")).alias("base"))
    rest = _replaced(F.col("text"), F.col("base"), lambda s: F.lit(" "))
    words = F.array_remove(F.array_distinct(F.split(rest, r"[^\p{L}]+")), "")
    texts = base.select("id", F.array_distinct(F.transform("base", lambda s: F.concat_ws(":", s["kind"], s["value"]))).alias("entities"), F.array_join(words, " ").alias("words"))
    texts.where("id is not null").dropDuplicates(["id"]).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    disclosing_terms(texts).write.parquet(f"{path}/terms")
    found = texts.select("id", F.explode(F.split("words", " ")).alias("word")).withColumn("term", F.lower("word")).join(spark.read.parquet(f"{path}/terms"), "term")
    found.groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias("_words")).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found").withColumnRenamed("id", "_id")

    docs = docs.withColumn("base", base_spans(F.col("text"))).withColumn("_id", id_).join(found, "_id", "left")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.col("_words"), F.lit(r")(?!\p{L})"))
    free = lambda t: ~F.exists("base", lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"]))
    terms = F.transform(F.filter(matches(F.col("text"), pattern), free), lambda t: F.struct(
        F.lit("term").alias("kind"), t["start"].alias("start"), t["stop"].alias("stop"), F.lower(t["value"]).alias("value")))
    none = F.array().cast("array<struct<kind:string, start:int, stop:int, value:string>>")
    return docs.withColumn("terms", F.when(F.col("_words").isNotNull(), terms).otherwise(none)).drop("_id", "_words")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with ``mark`` of every span in its place; of overlapping spans the first to start counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.when(s["start"] >= done["at"], F.concat(done["out"], between, mark(s))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), more.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(ordered, first, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first to start names the kind."""
    return _replaced(text, spans, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
