"""Finding license texts in documents with MinHash over overlapping text windows.

Templates are grouped by length.  For each group, documents are cut into
overlapping windows a quarter longer than the longest template of the group,
so that any occurrence lies whole inside one of them.  Such a window shares at
least 0.25 of its three-word shingles with the template (as a Jaccard
similarity), and with 40 bands of one MinHash each the two meet in a band with
a probability above 0.99999.  Windows that meet a template are then compared
with it shingle by shingle.

Windows without any of the words that every match must hold are left out
before they are hashed; :func:`markers` chooses these words from the templates.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.llm.license_templates import TEMPLATES

SHINGLE = 3
BANDS = 40
#: Share of a template's shingles that a document must hold.
CONTAINMENT = 0.8


def plain_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def markers(texts: list[str], containment: float = CONTAINMENT) -> list[str]:
    """Words such that any ``containment`` of a text's shingles holds at least one of them."""
    chosen: list[str] = []
    for text in sorted(texts, key=len):
        words = plain_words(text)
        shingles = [words[i:i + SHINGLE] for i in range(len(words) - SHINGLE + 1)]
        left = [s for s in shingles if not set(s) & set(chosen)]
        while len(left) >= containment * len(shingles) - 1e-9:
            count = Counter(w for s in left for w in set(s))
            chosen.append(max(count, key=lambda w: (min(len(w), 7), count[w], w)))
            left = [s for s in left if chosen[-1] not in s]
    return chosen


def shingle_hashes(words: Column) -> Column:
    """Hashes of every ``SHINGLE`` consecutive words; none for fewer words."""
    each = F.arrays_zip(*[F.slice(words, i + 1, F.greatest(F.size(words), F.lit(0))) for i in range(SHINGLE)])
    return F.slice(F.transform(each, lambda shingle: F.xxhash64(shingle)), 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(0)))


def bands(shingles: Column) -> Column:
    """The smallest shingle under each of ``BANDS`` hash functions."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))

    return F.array(*[least(seed) for seed in range(BANDS)])


def template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Templates with their shingles, bands and ``length``, the power of two that their word count doesn't exceed."""
    rows = [(i, name, words, max(4, 1 << (len(words) - 1).bit_length()))
            for i, (name, text) in enumerate(templates) if len(words := plain_words(text)) >= SHINGLE]
    frame = spark.createDataFrame(rows, "template int, license string, words array<string>, length int")
    return frame.withColumn("wanted", F.array_distinct(shingle_hashes(F.col("words")))).drop("words")


def window(length: int, start: Column) -> Column:
    """The window from ``start`` that holds any text of up to ``length`` words starting less than ``length // 4`` words later."""
    size = length + length // 4
    return F.struct(F.lit(length).alias("length"), start.alias("start"), F.slice("words", start + 1, size).alias("words"),
                    F.slice("shingles", start + 1, size - SHINGLE + 1).alias("shingles"))


def scan(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licenses in each document: ``key``, ``license``, ``containment``, ``first_word``, ``end_word``.

    One row for each document and license with a match, unless a fuller match of
    another license overlaps it; for the fullest, then longest, then first match: the share of the template's shingles that are there, and the
    range of words from the first to the last of them.  Words are runs of ASCII
    letters and digits, in any case.  Null, empty and unlicensed texts give no
    row; repeated keys count as one document.
    """
    spark = documents.sparkSession
    table = template_table(spark, templates)
    needed = markers([t for _, t in templates], containment)
    text = F.col(f"`{text}`").cast("string")
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    lengths = sorted({r.length for r in table.select("length").collect()})
    marked = (documents.filter(text.rlike(f"(?i)(?<![a-z0-9])(?:{'|'.join(needed)})(?![a-z0-9])"))
              .select(F.col(f"`{key}`").alias("key"), words.alias("words")))
    known = F.array(*[F.lit(w) for w in needed])
    hashed = marked.select("key", "words", shingle_hashes(F.col("words")).alias("shingles")).filter(F.size("shingles") > 0)
    # The shuffle spreads the few marked documents over all tasks; past it their words are data and aren't computed again for each window.
    hashed = hashed.repartition(F.xxhash64("shingles"))
    # Windows are cut inside the row, so that no row with a whole text is copied for each of them.
    cut = [F.transform(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(n // 4)), partial(window, n)) for n in lengths]
    near = F.filter(F.concat(*cut), lambda w: F.arrays_overlap(w["words"], known))
    windows = hashed.select("key", F.explode(near).alias("w")).select("key", "w.length", "w.start", "w.shingles")
    met = (windows.select("*", F.posexplode(bands(F.col("shingles"))).alias("band", "least"))
           .join(table.select("template", "length", F.posexplode(bands(F.col("wanted"))).alias("band", "least")), ["length", "band", "least"])
           .groupBy("key", "start", "template").agg(F.first("shingles").alias("shingles")))
    there = F.transform("shingles", lambda s: F.array_contains("wanted", s))
    found = (met.join(table.drop("length"), "template")
             .select("key", "license", (F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")).alias("containment"), "start",
                     there.alias("there"))
             .filter(F.col("containment") >= containment)
             .select("key", "license", "containment", (F.col("start") + F.array_position("there", True) - 1).cast("int").alias("first_word"),
                     (F.col("start") + F.size("there") - F.array_position(F.reverse("there"), True) + SHINGLE).cast("int").alias("end_word")))
    best = F.max_by(F.struct("containment", "first_word", "end_word"), F.struct("containment", F.col("end_word") - F.col("first_word"), -F.col("first_word")))
    each = found.groupBy("key", "license").agg(best.alias("best"))
    # A notice of another version of a license is nearly the same text: at each place the fullest match counts.
    all_of = F.collect_list(F.struct("license", "best.containment", "best.first_word", "best.end_word"))
    fullest = F.filter("all", lambda m: ~F.exists("all", lambda o: (o["containment"] > m["containment"]) & (o["first_word"] < m["end_word"])
                                                  & (m["first_word"] < o["end_word"])))
    return each.groupBy("key").agg(all_of.alias("all")).select("key", F.explode(fullest).alias("m")).select("key", "m.*")
