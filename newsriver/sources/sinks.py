"""Writers: landing folders, partitioned tables and small progress markers.

Writes that a retry may repeat are made idempotent: partitioned tables use
dynamic partition overwrite (a rerun replaces only the partitions it
writes), and progress markers are written only after the data they guard.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.sources.tables import exists


def write_lines(records: DataFrame, folder: str, column: str = "value") -> None:
    """Append one text line per record (newline-delimited JSON) to ``folder``."""
    records.select(F.col(column).alias("value")).write.mode("append").text(folder)


def write_partitioned(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present.

    Older partitions are left untouched, and writing the same rows again
    leaves one copy.  The rows of a partition are brought together first, so
    that it gets few files; a large one is still written by several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that whatever uses it twice computes it once."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_marker(spark: SparkSession, path: str, default: dict) -> dict:
    """Read a small JSON progress marker (a cursor), or ``default`` when none was saved."""
    if not exists(spark, path):
        return dict(default)
    rows = spark.read.text(path).collect()
    if not rows:
        return dict(default)
    return json.loads(rows[-1][0])


def save_marker(spark: SparkSession, path: str, marker: dict) -> None:
    """Replace the progress marker; call only after the guarded output is written."""
    spark.createDataFrame([(json.dumps(marker),)], "value string").coalesce(1).write.mode("overwrite").text(path)
