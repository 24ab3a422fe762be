"""Ordered scans that stay parallel when one group is very large.

A window partitioned by a hot key sends the whole key to one task.  For a
running maximum we split each group into fixed-size blocks of the ordering
column, compute block maxima (a small table), carry the maximum of earlier
blocks in with a window over that small table, and finish each block with a
bounded window.  Every task then holds at most one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
               block_size: int = 1_000_000) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same group with smaller ``order``.

    ``order`` must be a whole-number column (such as a bus offset).  The
    result is exact; blocks only bound the work of one task.
    """
    block = F.floor(F.col(order) / F.lit(block_size)).alias("_block")
    with_block = df.withColumn("_block", block)
    block_max = with_block.groupBy(*group, "_block").agg(F.max(value).alias("_block_max"))
    carry_w = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*group, "_block", F.max("_block_max").over(carry_w).alias("_carry"))
    inner_w = Window.partitionBy(*group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local", F.max(value).over(inner_w))
    joined = local.join(carry, on=[*group, "_block"], how="left")
    return joined.withColumn(out, _greatest_nullable(F.col("_local"), F.col("_carry"))).drop("_block", "_local", "_carry")


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))
