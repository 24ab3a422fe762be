"""Finding secrets with a trigram index.

Most texts hold no secret, and most patterns can only match where certain
trigrams are.  So the texts are indexed by trigram first, each pattern asks the
index for the texts that hold all it needs, and only those are searched.  The
index lists no trigram that no pattern needs.  A pattern without any needed
trigram, like that of hexadecimal numbers, reads every text.

Everything is DataFrame expressions.  What is shuffled for the index are hashes
and numbers.  Texts are shuffled only if the list of texts to search is too
long for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.llm.rows import stored
from newsriver.llm.secret_rules import RULES, Rule
from newsriver.llm.trigrams import ANY_TEXT, needed_trigrams

#: Most trigrams of one alternative that are looked up; they fit the bits of a long.
BITS = 62

SPANS = "array<struct<start:int,rule:int,end:int>>"


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row ``(trigram, key, digest)`` for each of the ``trigrams`` in each of ``texts(key, digest, text)``, in any case."""
    low = texts.select("key", "digest", F.lower("text").alias("text"))
    there = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains("text", t))
    return low.select(F.explode(there).alias("trigram"), "key", "digest")


def candidates(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(key, digest, rules)``: the numbers of the rules that can match each text, without those that need no trigram."""
    asked = []
    for number, rule in enumerate(rules):
        for way, needed in enumerate(needed_trigrams(rule.pattern)):
            chosen = sorted(needed)[:BITS]
            asked += [(t, number, way, 1 << bit, (1 << len(chosen)) - 1) for bit, t in enumerate(chosen)]
    asked = asked or [("", -1, 0, 1, 0)]
    # As large as the rules, whatever the number of texts.
    queries = F.broadcast(texts.sparkSession.createDataFrame(asked, "trigram string, rule int, way int, bit long, every long"))
    met = (postings(texts, sorted({a[0] for a in asked})).join(queries, "trigram")
           .groupBy("key", "digest", "rule", "way", "every").agg(F.bit_or("bit").alias("bits")).filter("bits = every"))
    return met.groupBy("key", "digest").agg(F.collect_set("rule").alias("rules"))


def spans(text: Column, number: int, rule: Rule) -> Column:
    """Places of the rule's matches in ``text``, from the first on and without overlap."""
    pattern = F.lit(rule.pattern)
    size = lambda parts: F.transform(parts, lambda p: F.length(p))
    found = size(F.regexp_extract_all(text, pattern, F.lit(0)))
    measured = size(F.regexp_extract_all(text, pattern, F.lit(rule.group))) if rule.group else found
    # Matches and the texts between them make up the whole.
    between = F.slice(size(F.split(text, rule.pattern, -1)), 1, F.size(found))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, step: Column) -> Column:
        first = so_far["end"] + step["between"]
        end = first + step["found"]
        span = F.struct(first.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(step["measured"] >= rule.least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    steps = F.arrays_zip(between.alias("between"), found.alias("found"), measured.alias("measured"))
    return F.aggregate(steps, start, add, lambda a: a["spans"])


def scan(documents: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``documents`` ``row`` (its columns) and ``secrets``: ``kind``, ``start`` and ``end`` of each secret.

    Places count characters from 0, ``end`` is the first after the secret.
    Matches of one rule don't overlap; those of several rules may, and are in
    order of start, then rule.  Null and empty texts have none.  Repeated rows
    stay repeated, and rows that share only the key are told apart.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                             F.col(f"`{key}`").alias("key"), F.xxhash64(whole).alias("digest"), whole.alias("text"))
    chosen = stored(candidates(texts, rules), "secret_candidates")
    chosen = chosen.select(F.col("key").alias("of"), F.col("digest").alias("of_digest"), "rules")
    joined = texts.join(chosen, F.col("key").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left")
    every = []
    for number, rule in enumerate(rules):
        there = F.col("text").rlike(rule.pattern)
        if needed_trigrams(rule.pattern) != ANY_TEXT:
            there = F.array_contains("rules", number) & there
        every.append(F.when(there, spans(F.col("text"), number, rule)).otherwise(F.array().cast(SPANS)))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return (joined.select("row", F.array_sort(F.concat(*every)).alias("spans"))
            .select("row", F.transform("spans", lambda s: F.struct(F.get(kinds, s["rule"]).alias("kind"), s["start"], s["end"])).alias("secrets")))
