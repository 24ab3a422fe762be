"""From raw documents to a training mix: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps.  Stages are written as Parquet and read again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsriver.llm import stages
from newsriver.llm.rows import stored
from newsriver.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic_documents),
    ("line_dedup", stages.drop_repeated_passages),
    ("near_copies", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_passages),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
