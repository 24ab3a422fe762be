"""Mixing the sources of a corpus to target weights by Poisson replication.

A source that holds ``size`` characters and shall give ``weight`` of the mix is
repeated ``weight * budget / size`` times on average.  The number of copies of
one document is drawn from the Poisson distribution with that mean: a hash of
the document is read as a uniform number, and the distribution is inverted at
it.  A document therefore gets the same copies in every run and on every
cluster, whatever its neighbours are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most sources whose rates are broadcast; beyond that they are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def source_sizes(documents: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Characters in each source, as ``(source, size)``; a null source is one of its own, null texts count as empty."""
    return (documents.groupBy(F.col(f"`{source}`").cast("string").alias("source"))
            .agg(F.sum(F.coalesce(F.length(F.col(f"`{text}`").cast("string")), F.lit(0))).alias("size")))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Weights proportional to ``size ** exponent``: below 1, small sources gain and large ones lose."""
    return sizes.select("source", F.pow(F.col("size"), F.lit(exponent)).alias("weight"))


def mix(documents: DataFrame, sizes: DataFrame, weights: DataFrame, budget: float = 1.0, seed: int = 0,
        key: str = "doc_id", source: str = "source") -> DataFrame:
    """``documents`` with each source repeated to its weight, in random order; ``row`` and ``copy`` (from 0).

    ``weights(source, weight)`` need not sum to one; sources without a weight,
    or with one that is null or not positive, are left out, and a source listed
    twice gets the sum.  ``budget`` is the size of the mix as a multiple of the
    size of ``documents``.  Sources without any characters keep each document
    once on average if they have a weight.

    Rows with equal keys get equal numbers of copies.  A null key is a key like
    any other.  An empty table gives an empty mix.
    """
    rates = replication_rates(sizes, weights, budget)
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{source}`").cast("string").alias("source"))
    counted = (rows.join(rates, rows["source"].eqNullSafe(rates["source"]))
               .select("row", "key", poisson(uniform(F.col("key"), F.lit(seed)), F.col("up_to")).alias("copies")))
    copies = counted.filter("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return shuffled(copies.withColumn("place", F.xxhash64("key", "copy", F.lit(seed + 1)))).select("row", "copy")


def replication_rates(sizes: DataFrame, weights: DataFrame, budget: float = 1.0) -> DataFrame:
    """For each source its mean number of copies, ``rate``, and the distribution function ``up_to`` of its Poisson law."""
    weights = weights.filter("weight > 0").groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
    both = sizes.join(weights, sizes["source"].eqNullSafe(weights["of"])).select("source", "size", "weight")
    total = both.agg(F.sum("weight").alias("weight"), F.sum("size").alias("kept")).first()
    size = sizes.agg(F.sum("size")).first()[0] or 0
    rate = F.when(F.col("size") > 0, F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(float(budget * size)) / F.col("size")).otherwise(1.0)
    return both.select("source", rate.alias("rate")).select("source", "rate", poisson_distribution(F.col("rate")).alias("up_to"))


def poisson_distribution(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until the rest is beyond double precision."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("up_to"))
    log_p = lambda k: k * F.log(rate) - rate - F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>")), F.lit(0.0), lambda s, i: s + F.log(i.cast("double")))
    add = lambda a, k: F.struct((a["sum"] + F.exp(log_p(k))).alias("sum"), F.concat(a["up_to"], F.array(a["sum"] + F.exp(log_p(k)))).alias("up_to"))
    return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda a: a["up_to"])


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson(u: Column, up_to: Column) -> Column:
    """The smallest k with ``u < P(X <= k)``."""
    return F.size(F.filter(up_to, lambda p: p <= u))


def shuffled(frame: DataFrame) -> DataFrame:
    """Rows dealt to partitions at random by the hash in ``place``, and in random order within each."""
    return frame.repartition(F.col("place")).sortWithinPartitions("place")
