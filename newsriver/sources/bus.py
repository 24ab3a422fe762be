"""The article message bus.

The bus is a Kafka topic in production.  ``read_bus`` subscribes from the
earliest offset and tolerates lost data (aged-out segments); offline the same
records come from Parquet files with the Kafka source's columns, so every
downstream operator sees one schema either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsriver.schemas import BUS_RECORD
from newsriver.sources.tables import exists

#: The topic of articles, unless a job names another.
TOPIC = "articles"

LOG_RECORD = T.StructType([*BUS_RECORD.fields, T.StructField("record_id", T.StringType())])


def read_bus(spark: SparkSession, location: str, *, streaming: bool = False, topic: str | None = None,
             kafka_servers: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Bus records ``(key, value, topic, partition, offset, timestamp, timestampType)``.

    With ``kafka_servers`` the topic is read through the Kafka source from the
    earliest offset with ``failOnDataLoss=false``; otherwise ``location`` is a
    folder (or file) of Parquet records in the same shape.
    """
    if kafka_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic or location)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*BUS_RECORD.fieldNames())
    if streaming:
        reader = spark.readStream.schema(BUS_RECORD)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        folder, pattern = stream_location(location)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        return reader.parquet(folder)
    return spark.read.schema(BUS_RECORD).parquet(location)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per bus record: a replayed record repeats ``(topic, partition, offset)``."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def stream_location(location: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single file is watched through its folder and name."""
    import os

    local = location[len("file:"):] if location.startswith("file:") else location
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return location, None


def publish_new(records: DataFrame, log: str, *, topic: str = TOPIC, kafka_servers: str | None = None) -> None:
    """Publish the records whose ``record_id`` the log doesn't hold yet, so that publishing again adds nothing.

    The log is a folder of bus records with their ids, and a record is published
    by being in it: one write commits both or neither.  Offline the log is the
    bus itself, and :func:`read_bus` reads it.  With ``kafka_servers`` a stream
    carries it on to the topic from where it stopped the last time.  One job at
    a time may publish to a log.
    """
    spark = records.sparkSession
    new, start = records.dropDuplicates(["record_id"]), 0
    if exists(spark, log):
        known = spark.read.schema(LOG_RECORD).parquet(log)
        start = (known.agg(F.max("offset")).first()[0] or 0) + 1
        new = new.join(known.select("record_id"), "record_id", "left_anti")
    made = {"value": F.col("value").cast("binary"), "topic": F.lit(topic), "partition": F.lit(0), "offset": F.lit(start) + F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(), "timestampType": F.lit(0), "record_id": F.col("record_id"), "key": F.lit(None)}
    new.select(*[made[f.name].cast(f.dataType).alias(f.name) for f in LOG_RECORD.fields]).write.mode("append").parquet(log)
    if kafka_servers:
        sent = write_bus(spark.readStream.schema(LOG_RECORD).parquet(log), topic, kafka_servers=kafka_servers, checkpoint=f"{log}_sent")
        sent.awaitTermination()


def write_bus(records: DataFrame, location: str, *, topic: str | None = None, kafka_servers: str | None = None,
              checkpoint: str | None = None):
    """Publish records (a ``value`` column, JSON text) to the bus with no key.

    With ``kafka_servers`` the records go to the Kafka topic (a streaming
    frame needs ``checkpoint``); otherwise they are appended as
    newline-delimited JSON to the ``location`` folder.
    """
    out = records.select("value")
    if kafka_servers:
        if records.isStreaming:
            return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                    .option("topic", topic or location).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic or location).save()
        return None
    if records.isStreaming:
        return out.writeStream.format("text").option("path", location).option("checkpointLocation", checkpoint).start()
    out.write.mode("append").text(location)
    return None
