"""Reading message topics (Kafka) as streams of string keys and values.

This uses Spark's Kafka connector, which must be on the classpath
(``spark-sql-kafka``). Each micro-batch's offsets are recorded in the
query checkpoint, so consumption is exactly-once into an idempotent sink.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_options(brokers: str, topic: str, starting_offsets: str = "latest", options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Settings of a subscription to one topic. A stream that goes on from a checkpoint
    starts at its own offsets, whatever ``starting_offsets`` says."""
    return {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting_offsets, **(options or {})}


def decode_records(records: DataFrame) -> DataFrame:
    """The connector's records with key and value, which are bytes, as text."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp")


def read_topic(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic: ``key``, ``value`` (strings), ``topic``,
    ``partition``, ``offset`` and ``timestamp`` per record."""
    return decode_records(spark.readStream.format("kafka").options(**topic_options(brokers, topic, starting_offsets, options)).load())
