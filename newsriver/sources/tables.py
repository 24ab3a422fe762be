"""Saved Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.session import table_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; a storage fault is raised, never taken for a missing table."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def table_version(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of the table is added, removed or rewritten, on any storage."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with the table's own schema."""
    from newsriver.sources.bus import stream_location

    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = stream_location(path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def read_training_csv(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read a labelled-text CSV export with a header.

    Types are inferred unless ``schema`` is given; ``multiLine`` keeps texts
    with embedded newlines in one record.  Blanks at either end are kept.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("maxCharsPerColumn", -1))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_backlog(spark: SparkSession, path: str) -> DataFrame:
    """The stored backlog (``seq``, the eight article columns, ``fetch_date``), or an empty table of that shape."""
    from newsriver.schemas import BACKLOG

    if exists(spark, path):
        return spark.read.schema(BACKLOG).parquet(path)
    return spark.createDataFrame([], BACKLOG)
