"""Labelled documents for the classifiers, split by a hash of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Most label rows that are broadcast to the documents; with more, both sides are shuffled.
BROADCAST_LABELS = 2_000_000


def fold(key: Column) -> Column:
    """0 to 4, from the CRC-32 of the id as text.  Fold 0 is held out: no model learns from it.  A null id is held out."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(FOLDS)), F.lit(0)).cast("int")


def labelled(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """``documents`` that have a 0 or 1 in ``label`` and aren't held out, with this value as ``label`` and their ``fold``."""
    known = (labels.select(F.col(key).alias("of"), F.col(label).cast("int").alias("label"), fold(F.col(key)).alias("fold"))
             .filter("label in (0, 1) and fold != 0").dropDuplicates(["of"]))
    if known.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)
    return documents.join(known, documents[key] == known["of"]).drop("of")
