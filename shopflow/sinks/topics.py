"""Publishing messages to topics.

``write_topic`` uses Spark's Kafka connector (``spark-sql-kafka`` on the
classpath). ``publish_to_folder`` gives the same guarantees on shared storage:
one folder per topic, and all messages of one key in one file, in change
order, so a consumer reading a key sees its changes in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_records(messages: DataFrame, topic: Column | str, key: Column | str | None, value: Column | str) -> DataFrame:
    """Shape rows as topic records: ``topic``, ``key`` and ``value`` text.
    Records with the same key go to the same topic partition, which keeps
    their order."""
    def as_col(c):
        return F.col(c) if isinstance(c, str) else c
    return messages.select(as_col(topic).alias("topic"),
                           (as_col(key).cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
                           as_col(value).cast("string").alias("value"))


def producer_options(brokers: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Settings of the connector's writer: a record counts once all replicas have it,
    and one that is sent again isn't stored twice."""
    return {"kafka.bootstrap.servers": brokers, "kafka.acks": "all", "kafka.enable.idempotence": "true", **(options or {})}


def write_topic(records: DataFrame, brokers: str, checkpoint: str | None = None, options: Mapping[str, str] | None = None):
    """Publish ``topic, key, value`` rows. A stream is started with its
    checkpoint (and returned); a batch is written at once."""
    settings = producer_options(brokers, options)
    if records.isStreaming:
        return records.writeStream.format("kafka").options(**settings, checkpointLocation=checkpoint).start()
    records.write.format("kafka").options(**settings).save()
    return None


def ordered_records(routed: DataFrame) -> DataFrame:
    """Records of routed change messages keyed by row id: those of one key lie in one
    Spark partition, sorted by ``(change_seq, row_index)``."""
    ordered = routed.repartition("msg_key").sortWithinPartitions("change_seq", "row_index")
    return topic_records(ordered, "topic", "msg_key", "value")


def publish_routed_changes(routed: DataFrame, brokers: str) -> None:
    """Publish routed change messages in change order per key; one key maps to one
    topic partition."""
    write_topic(ordered_records(routed), brokers)


def publish_to_folder(routed: DataFrame, path: str, partitions: int | None = None) -> None:
    """Publish routed change messages under ``path/topic=<name>/``: rows are
    hash-partitioned by (topic, key), so each key's messages land in one
    file, sorted by ``(change_seq, row_index)``. Rewriting the same input
    replaces the folder's content with the same messages."""
    n = partitions or int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (routed.repartition(n, "topic", "msg_key")
               .sortWithinPartitions("topic", "msg_key", "change_seq", "row_index"))
    ordered.write.mode("overwrite").partitionBy("topic").parquet(path)
