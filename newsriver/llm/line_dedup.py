"""Removing passages that repeat earlier text, line by line.

Every line is hashed.  From each line on, and back from each line, the lines
are taken together until they hold ``min_words`` words: a window.  Each window
chooses the smallest of its line hashes as its fingerprint (winnowing), so two
places that share a whole window always share a fingerprint, while most lines
are never chosen.  Fingerprints are joined by position.  Only where one occurs
at two places are the matches extended, forwards and backwards, to whole
windows; a window that also occurs earlier is deleted.

The windows of a repeated run reach both of its ends, so all of its lines go.
Everything is DataFrame expressions, and only hashes are shuffled before the
deletions are applied to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that a run of lines has at least if it is to count as a repeated passage.
MIN_WORDS = 50
#: What ``\\s`` matches: the words of a line are what lies between.
WHITE_SPACE = " \t\n\v\f\r"


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, digest, lines)``: numbers (from 0) of the lines to delete from each document that has any.

    A line is deleted if it belongs to a run of lines of ``min_words`` words or
    more that occurs earlier, in order of key and line.  Lines are equal if
    they are without outer white space; blank lines don't count and
    go with the run that they are in.  Overlapping
    repeats, like one line many times over, are cut down to their beginning.

    Rows that are equal in key and text are one document.  Rows that share only
    the key, or have none, are told apart by ``digest``, the hash of the text.
    """
    lines = (identified(documents, key, text).select("key", "digest", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("key", "digest", "line", F.trim("text", F.lit(WHITE_SPACE)).alias("text")).filter("text != ''")
             .select("key", "digest", "line", F.xxhash64("text").alias("hash"), F.size(F.split("text", r"\s+")).cast("long").alias("words"))
             .repartition("key", "digest").dropDuplicates(["key", "digest", "line"]))
    in_order = Window.partitionBy("key", "digest").orderBy("line")
    placed = lines.select("*", F.sum("words").over(in_order).alias("end")).select("*", (F.col("end") - F.col("words")).alias("start"))
    windows = None
    for order, frame in (("start", (0, min_words - 1)), ("end", (1 - min_words, 0))):
        over = Window.partitionBy("key", "digest").orderBy(order).rangeBetween(*frame)
        side = (placed.select("key", "digest", F.sum("words").over(over).alias("words"), F.min("hash").over(over).alias("fingerprint"),
                              F.min("line").over(over).alias("first"), F.max("line").over(over).alias("last"),
                              F.xxhash64(F.collect_list("hash").over(over)).alias("content"))
                .filter(F.col("words") >= min_words).drop("words"))
        windows = side if windows is None else windows.unionByName(side)
    place = F.struct("key", "digest", "first")
    some_place = F.xxhash64("key", "digest", "first")
    shared = windows.groupBy("fingerprint").agg(F.min(some_place).alias("a"), F.max(some_place).alias("b")).filter("a != b").select("fingerprint")
    matches = windows.join(shared, "fingerprint")
    earliest = matches.groupBy("content").agg(F.min(place).alias("kept"), F.max(place).alias("b")).filter("kept != b").drop("b")
    later = matches.join(earliest, "content").filter(place != F.col("kept"))
    return (later.select("key", "digest", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("key", "digest").agg(F.collect_set("line").alias("lines")))


def identified(documents: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    text = F.col(f"`{text}`").cast("string")
    return documents.select(*more, F.col(f"`{key}`").alias("key"), F.xxhash64(text).alias("digest"), text.alias("text"))


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document ``row``, its ``text`` without :func:`repeated_lines`, and ``n_deleted``, how many those are.

    The remaining lines stay as they are, joined by the same newlines.  Null
    and empty texts stay null and empty.  Repeated rows stay repeated.
    """
    deleted = repeated_lines(documents, min_words, key, text)
    rows = identified(documents, key, text, F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    return (rows.join(deleted, rows["key"].eqNullSafe(deleted["key"]) & (rows["digest"] == deleted["digest"]), "left")
            .select("row", F.when(F.col("lines").isNull(), rows["text"]).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_deleted")))
