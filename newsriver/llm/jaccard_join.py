"""Documents that share most of their word n-grams, by an exact Jaccard join.

1. Texts with equal sets of shingles become one class; the rest works on classes.
2. The smallest shingle hashes of each class are a random sample of its set.
   Of the smallest hashes in either of two similar sets, a share as large as
   their similarity is expected in both.  The sample is so large that fewer than
   12 have a chance below 1e-9: 40 hashes for a similarity of 0.75, more for less.
3. The samples are ordered from rare to common shingles.  Two of them can only
   have 12 in common if they share one in their first part (prefix filter).
   Shingles that are in no other sample count as the rarest and passages that
   many documents quote come last, so most texts meet no other here.
4. Classes that meet in this way, directly or through others, form a block.
   The whole sets of a block are joined exactly by a prefix tree.  Large blocks
   are cut into parts of bounded size, and every pair of parts is joined.
5. Links make components.  Only spanning edges leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.llm import words as W
from newsriver.llm.components import components
from newsriver.llm.prefix_tree import PrefixTree
from newsriver.llm.rows import map_texts, stored
from newsriver.session import ship_package

#: Sampled shingles that two similar sets have in common, but for a chance of at most ``MISSED``.
IN_COMMON, MISSED = 12, 1e-9
#: Most sets, and most of their shingles, that one task joins at a time.
PART_SETS, PART_SHINGLES = 2_000, 1_000_000
#: Most document ids that are broadcast to pick out their texts; with more, both sides are shuffled.
BROADCAST_IDS = 1_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``size`` words, or of the whole text if it has fewer."""
    for block in W.blocks(texts, W.NOT_SPACE):
        every, bounds = W.shingles(block.hashes, size), block.bounds.tolist()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= size:
                yield np.unique(every[a:b - size + 1])
            else:
                yield W.shingles(block.hashes[a:b], b - a) if b > a else every[:0]


def sample_size(percent: int) -> int:
    """The least multiple of 40 that leaves a chance below ``MISSED`` of fewer than ``IN_COMMON`` in common."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    share, n = percent / 100, 40
    while sum(math.comb(n, i) * share ** i * (1 - share) ** (n - i) for i in range(IN_COMMON)) >= MISSED:
        n += 40
    return n


def signatures(texts: pa.Array, size: int, sample: int) -> list:
    n, digests, samples = [], [], []
    for shingles in shingle_sets(texts, size):
        n.append(len(shingles))
        digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
        samples.append(shingles[:sample].view(np.int64))
    return [n, digests, samples]


def link(documents: DataFrame, percent: int = 75, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component`` and ``n_links`` for every row of ``documents``.

    Two documents link if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent``.  ``component`` is the smallest key that
    links lead to, its own included; ``n_links`` counts the linked documents.
    Words are divided by ASCII white space, and A-Z are lower-cased.

    Texts with fewer words are one shingle.  Null texts and texts without words
    have none and link with nothing.  Rows that repeat a key and text link with
    each other.  A row without a key shows the component of its text, if others
    have that text, but names none itself.
    """
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    sample = sample_size(percent)
    signed = stored(map_texts(rows, lambda: lambda texts: signatures(texts, size, sample), "n long, digest binary, sample array<long>", keep=["key"])
                    .select("row.key", "found.*"), "signatures")
    classes = (signed.filter("key is not null and digest is not null").groupBy("digest")
               .agg(F.min("key").alias("id"), F.min("n").alias("n"), F.count(F.lit(1)).alias("copies")))
    members = stored(signed.select("key", "digest", F.col("n").alias("n_shingles"), "sample").join(classes, "digest", "left")
                     .select("key", "n_shingles", "id", "copies", F.when(F.col("key") == F.col("id"), F.col("sample")).alias("sample")), "classes")
    alike = similar_classes(rows, members, percent, size)
    return (members.join(alike, "id", "left")
            .select("key", "n_shingles", F.coalesce("component", "id", "key").alias("component"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links")))


def similar_classes(rows: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    """``(id, component, links)`` of the classes that have a similar one."""
    classes = members.filter("sample is not null").dropDuplicates(["id"]).select("id", F.col("n_shingles").alias("n"), "copies", "sample")
    blocks = components(meetings(by_rarity(classes), percent))
    found = stored(joined_blocks(rows, blocks.join(classes.drop("sample"), "id"), percent, size), "links")
    whole = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    return (found.groupBy("id").agg(F.sum("links").alias("links")).join(whole, "id")
            .select("id", F.col("root").alias("component"), "links"))


def by_rarity(classes: DataFrame) -> DataFrame:
    """``(id, n, common)``: the shingles of each sample that others have too, from rare to common."""
    single = classes.select("id", "n", F.explode("sample").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    ranked = F.array_sort(F.collect_list(F.struct("sets", "shingle")))
    return single.join(counts, "shingle").groupBy("id", "n").agg(ranked["shingle"].alias("common"))


def meetings(ordered: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` from each class to the first one that shares a shingle of its sample's first part."""
    needed = F.least(F.lit(IN_COMMON), F.ceil(F.col("n") * percent / 100))
    first_part = F.slice("common", 1, F.greatest(F.lit(0), F.size("common") - needed + 1).cast("int"))
    prefixes = stored(ordered.select("id", F.explode(first_part).alias("shingle")), "prefixes")
    first = prefixes.groupBy("shingle").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last")
    return prefixes.join(first, "shingle").select(F.col("id").alias("a"), F.col("first").alias("b"))


def joined_blocks(rows: DataFrame, chosen: DataFrame, percent: int, size: int) -> DataFrame:
    """``(id, least, links)``: from each task and set, an edge that keeps its component together, and the documents it links with there."""
    ship_package(rows.sparkSession)
    parts = chosen.groupBy("root").agg(F.ceil(F.greatest(F.count(F.lit(1)) / PART_SETS, F.sum("n") / PART_SHINGLES)).cast("int").alias("parts"))
    chosen = stored(chosen.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")), "blocks")
    small = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    texts = rows.join(small, rows["key"] == small["id"])
    make = lambda: lambda texts: [[s.view(np.int64) for s in shingle_sets(texts, size)]]
    sets = map_texts(texts, make, "shingles array<long>", keep=chosen.columns).select("row.*", "found.shingles").filter(F.size("shingles") == F.col("n"))
    tasks = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("task"), (F.col("part") != F.col("other")).alias("across"),
                     "part", "id", "n", "copies", "shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "task"):
            yield joined(group, percent)

    kind = chosen.schema["id"].dataType.simpleString()
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(run, f"id {kind}, least {kind}, links long")


def grouped(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows with equal values in ``column``, by which they are sorted, one group at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and b > a and held[0].column(column)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def joined(group: pa.Table, percent: int) -> pa.RecordBatch:
    # A repeated row would count twice.
    _, order = np.unique(group["id"].to_numpy(), return_index=True)
    group = group.take(pa.array(order))
    shingles = group["shingles"].combine_chunks()
    cuts = shingles.offsets.to_numpy()
    flat = shingles.values.to_numpy()
    sets = [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    copies, part, across = group["copies"].to_numpy(), group["part"].to_numpy(), group["across"].to_numpy()
    least, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i, others in PrefixTree(sets, group["n"].to_numpy()).join(percent):
        # A task for two parts leaves the pairs within each of them to the parts' own tasks.
        others = others[part[others] != part[i]] if across[i] else others
        links[i] += copies[others].sum()
        links[others] += copies[i]
        own = np.unique(least[np.append(others, i)])
        if len(own) > 1:
            least[np.isin(least, own)] = own[0]
    kept = np.flatnonzero(links)
    ids = group["id"].combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(kept)), ids.take(pa.array(least[kept])), pa.array(links[kept])], ["id", "least", "links"])
