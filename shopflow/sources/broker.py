"""Topics of a message broker: the jobs' inputs as they arrive there, and results as messages.

The broker is read and written through Spark's Kafka connector, which the cluster provides
(``--packages org.apache.spark:spark-sql-kafka-0-10_2.13``).  Broker messages and the raw tables carry
the same records, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import json as J


def reader_options(servers: str, topic: str, per_batch: int | None = None) -> dict[str, str]:
    """Read ``topic`` from its start, and stop rather than skip messages that the broker has lost."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": "earliest", "failOnDataLoss": "true"}
    return options | ({"maxOffsetsPerTrigger": str(per_batch)} if per_batch else {})


def read_messages(spark: SparkSession, servers: str, topic: str, per_batch: int | None = None) -> DataFrame:
    """A topic as a stream of messages; a checkpoint of the query remembers the offsets."""
    return spark.readStream.format("kafka").options(**reader_options(servers, topic, per_batch)).load()


def position() -> Column:
    """A message's place as one number: unique in its topic, ascending within a partition.

    Messages of different topics can share a number; jobs that read several tell them apart by ``topic``.
    """
    return (F.shiftleft(F.col("partition").cast("long"), 44) + F.col("offset")).alias("seq")


def log_lines(messages: DataFrame) -> DataFrame:
    """Messages of the behaviour-log topic as ``seq, arrived_at, line``."""
    return messages.select(position(), F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("line"))


def change_records(messages: DataFrame) -> DataFrame:
    """Messages of a change topic as ``seq, topic, op, ts_ms, before, after``, images as JSON text.

    A message that is no JSON has null fields, which the change jobs quarantine.
    """
    parsed = J.with_parsed(messages.withColumn("text", F.col("value").cast("string")), F.col("text"), "doc")
    doc = F.col("doc")
    return parsed.select(position(), "topic", J.text(doc, "op").alias("op"), J.integer(J.node(doc, "ts_ms")).alias("ts_ms"),
                         J.text(doc, "before").alias("before"), J.text(doc, "after").alias("after"))


def to_messages(df: DataFrame, topic: str | Column, value: str | Column, key: str | Column | None = None) -> DataFrame:
    """``topic, key, value`` rows to publish; ``topic`` is a name, or a column that names each row's topic.

    Objects become JSON.  Messages of one key keep their order at the broker.
    """
    name = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(name.alias("topic"), (F.lit(None) if key is None else F.col(key) if isinstance(key, str) else key)
                     .cast("string").alias("key"), F.to_json(value).alias("value"))


def write_messages(messages: DataFrame, servers: str) -> None:
    """Publish a batch of ``topic, key, value`` rows; also usable within ``foreachBatch``."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
