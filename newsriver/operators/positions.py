"""Consecutive numbering in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here rows are cut into blocks of the ordering column; block sizes form a
small table whose running sum gives each block's starting position, and a
window bounded to one block numbers the rows inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: str, out: str = "position", block_size: int = 1_000_000,
                  partition: list[str] | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of each row in ``order`` (ties broken arbitrarily but stably).

    ``order`` must be a whole-number column; ``partition`` restarts numbering per group.
    """
    keys = list(partition or [])
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    sizes = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    start_w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_blk", F.coalesce(F.sum("_n").over(start_w), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order)
    numbered = blocked.withColumn("_inner", F.row_number().over(inner) - 1)
    return (numbered.join(starts, on=[*keys, "_blk"], how="inner")
            .withColumn(out, (F.col("_start") + F.col("_inner")).cast("long"))
            .drop("_blk", "_inner", "_start"))
