"""The document index table.

The index is a Parquet table of the 15 document columns.  ``ensure_index``
creates it (empty, typed) when absent; ``write_validated`` appends the valid
rows and keeps rejected rows with their reason in a quarantine table beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators.index import split_checked
from newsriver.schemas import INDEX_DOCUMENT
from newsriver.sources.tables import exists


def ensure_index(spark: SparkSession, path: str) -> None:
    """Create the typed, empty index table at ``path`` if none exists."""
    if not exists(spark, path):
        spark.createDataFrame([], INDEX_DOCUMENT).write.mode("ignore").parquet(path)


def quarantine_path(index_path: str) -> str:
    return index_path.rstrip("/") + "_quarantine"


def write_validated(checked: DataFrame, index_path: str, batch_id: int | None = None, keep_undated: bool = False) -> None:
    """Append rows with a NULL ``reject_reason`` to the index, the rest to quarantine.

    ``keep_undated`` indexes documents with an unreadable date too, without it.

    With ``batch_id`` each part is written under its own ``batch_id=<n>``
    folder with overwrite, so a replayed micro-batch replaces its output.
    """
    checked = checked.persist()
    valid, rejected = split_checked(checked, keep_undated)
    # Rows take the index's declared shape: missing columns are typed NULLs.
    valid = valid.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in valid.columns
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in INDEX_DOCUMENT.fields])
    if batch_id is None:
        valid.write.mode("append").parquet(index_path)
        rejected.write.mode("append").parquet(quarantine_path(index_path))
    else:
        valid.write.mode("overwrite").parquet(f"{index_path}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path(index_path)}/batch_id={batch_id}")
    checked.unpersist()

