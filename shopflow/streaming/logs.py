"""Streaming jobs over the app log topics.

The topics are read as streams with an explicit record schema (topic
offset, partition, receive time and message text). Each micro-batch is
parsed, its rejects go to a quarantine table, and results go to keyed
upsert tables, so a replayed batch changes nothing and a restarted job
resumes from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.columns import date_of_epoch_ms
from shopflow.operators.records import EVENT_FIELDS, STARTUP_FIELDS, parse_log_records, rejected_records, valid_records
from shopflow.operators.relational import first_per_key
from shopflow.plans.logs import DEVICE_COLUMNS, EVENT_COLUMNS, coupon_alerts
from shopflow.session import job_dir
from shopflow.sinks.upsert import BATCH, first_rows, latest_rows, read_batches, write_batch
from shopflow.streaming.runner import run_each_batch
from shopflow.tables import read_table_stream

RAW_COLUMNS = ["topic", "msg_offset", "kafka_partition", "recv_ts", "value"]
RAW_SCHEMA = "topic STRING, msg_offset BIGINT, kafka_partition INT, recv_ts TIMESTAMP, value STRING"
# Device clocks can give any date. Folders are only chosen by date up to this many.
MOST_DATES = 1000


def _of_dates(table: DataFrame, column: str, dates: DataFrame) -> DataFrame:
    """Leave out folders of other dates. Rows still have to be matched: with very many
    dates all folders are read."""
    found = [r[0] for r in dates.distinct().limit(MOST_DATES + 1).collect()]
    return table.where(F.col(column).isin(found)) if len(found) <= MOST_DATES else table


def _quarantine(parsed: DataFrame, topic: str, path: str, batch_id: int) -> None:
    rejects = rejected_records(parsed).select(F.lit(topic).alias("topic"), "msg_offset", "value")
    write_batch(rejects.dropDuplicates(["msg_offset"]), path, batch_id)


# -- raw landing table -------------------------------------------------------

def land_raw_logs(streams: dict[str, DataFrame], table: str, checkpoint: str, available_now: bool = True):
    """Land topic records into one append-only raw table, one row per
    (topic, msg_offset) however often a record is delivered.

    Copies are removed inside the batch; copies of records landed by earlier
    batches are removed by an anti-join with the landed keys, restricted to
    the batch's offset range per topic, which Parquet statistics turn into a
    small read. The current batch's own folder is excluded, so a replay
    rewrites it unchanged.
    """
    union = None
    for topic, stream in streams.items():
        tagged = stream.select(F.lit(topic).alias("topic"), "msg_offset", "kafka_partition", "recv_ts", "value")
        union = tagged if union is None else union.unionByName(tagged)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["topic", "msg_offset"]).persist()
        write_batch(not_landed(batch, table, batch.schema, batch_id), table, batch_id, partition_by=["topic"])
        batch.unpersist()

    return run_each_batch(union, handle, checkpoint, available_now=available_now)


def not_landed(batch: DataFrame, table: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
    """Records of a batch that no other batch has landed in ``table``, by topic and offset."""
    bounds = batch.groupBy("topic").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")).collect()
    if not bounds:
        return batch
    near = reduce(Column.__or__, [(F.col("topic") == b["topic"]) & F.col("msg_offset").between(b["lo"], b["hi"]) for b in bounds])
    landed = read_batches(batch.sparkSession, table, schema)
    return batch.join(landed.where(near & (F.col(BATCH) != batch_id)).select("topic", "msg_offset"), ["topic", "msg_offset"], "left_anti")


def raw_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both app log topics landed as one raw table, each record once."""
    run = job_dir(spark, "raw_log_ingest")
    streams = {"startup": read_table_stream(spark, data_dir, "startup_msgs"),
               "event": read_table_stream(spark, data_dir, "event_msgs")}
    land_raw_logs(streams, f"{run}/table", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/table", RAW_SCHEMA, text_columns=["topic"]).select(*RAW_COLUMNS)


RAW_LOG_INGEST_SQL = """
SELECT DISTINCT 'startup' AS topic, msg_offset, kafka_partition, recv_ts, value FROM startup_msgs
UNION ALL
SELECT DISTINCT 'event' AS topic, msg_offset, kafka_partition, recv_ts, value FROM event_msgs
"""


# -- daily active devices ------------------------------------------------------

def stream_daily_active(startups: DataFrame, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, counts: str | None = None):
    """First start-up per (log_date, mid): each batch keeps its own first
    records; readers keep the first over all batches, so late records still
    win when they are earlier, and replays change nothing.

    With ``counts``, each batch also records its stage counts there:
    ``received`` rows, ``unseen`` valid rows whose device-day no earlier batch
    stored (looked up only in the dates the batch touches, by partition
    pruning) and ``first_per_device`` after in-batch deduplication.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_records(batch, STARTUP_FIELDS).persist()
        _quarantine(parsed, "startup", quarantine, batch_id)
        valid = valid_records(parsed).select(*DEVICE_COLUMNS)
        if counts:
            _stage_counts(parsed, valid, table, counts, batch_id)
        firsts = first_per_key(valid, ["log_date", "mid"], ["ts", "msg_offset"])
        write_batch(firsts, table, batch_id, partition_by=["log_date"])
        parsed.unpersist()
    return run_each_batch(startups, handle, checkpoint, available_now=available_now)


def _stage_counts(parsed: DataFrame, valid: DataFrame, table: str, counts: str, batch_id: int) -> None:
    spark = parsed.sparkSession
    stored = read_batches(spark, table, valid.schema, text_columns=["log_date"]).where(F.col(BATCH) < batch_id)
    seen = _of_dates(stored, "log_date", valid.select("log_date")).select("log_date", "mid").distinct()
    unseen = valid.join(seen, ["log_date", "mid"], "left_anti")
    stages = (parsed.agg(F.count(F.lit(1)).alias("n")).select(F.lit("received").alias("stage"), "n")
              .unionByName(unseen.agg(F.count(F.lit(1)).alias("n")).select(F.lit("unseen").alias("stage"), "n"))
              .unionByName(unseen.select("log_date", "mid").distinct().agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("first_per_device").alias("stage"), "n")))
    write_batch(stages.select("stage", F.col("n").alias("rows")), counts, batch_id)


def read_daily_active(spark: SparkSession, table: str) -> DataFrame:
    schema = ", ".join(f"{c} {'BIGINT' if c in ('ts', 'msg_offset') else 'STRING'}" for c in DEVICE_COLUMNS)
    return first_rows(read_batches(spark, table, schema, text_columns=["log_date"]), ["log_date", "mid"],
                      ["ts", "msg_offset"]).select(*DEVICE_COLUMNS)


def daily_active_devices_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_dir(spark, "daily_active_devices")
    stream_daily_active(read_table_stream(spark, data_dir, "startup_msgs"), f"{run}/table",
                        f"{run}/rejects", f"{run}/checkpoint")
    return read_daily_active(spark, f"{run}/table")


# -- coupon alerts -------------------------------------------------------------

ALERT_COLUMNS = ["doc_id", "mid", "uids", "item_ids", "events", "ts", "alert_date"]
ALERT_SCHEMA = ("doc_id STRING, mid STRING, uids ARRAY<STRING>, item_ids ARRAY<STRING>, events ARRAY<STRING>, ts BIGINT, "
                "alert_date STRING, deleted BOOLEAN")
WINDOW_MS, SLIDE_MS = 300_000, 5_000


def _touched_minutes(events: DataFrame) -> DataFrame:
    """(mid, minute) of every window end that a new event can change."""
    pane = F.floor(F.col("ts") / SLIDE_MS).cast("bigint")
    first_end, last_end = pane * SLIDE_MS + SLIDE_MS, pane * SLIDE_MS + WINDOW_MS
    return events.select("mid", F.explode(F.sequence(F.floor(first_end / 60_000).cast("bigint"),
                                                     F.floor(last_end / 60_000).cast("bigint"))).alias("minute")).distinct()


def stream_coupon_alerts(events: DataFrame, landed: str, alerts: str, quarantine: str, checkpoint: str,
                         available_now: bool = True):
    """Coupon-abuse alerts kept exact however late an event arrives.

    Each batch lands its valid events, then recomputes only the device
    minutes whose windows the new events fall in, from the landed events of
    those devices and the five minutes before. Recomputed alerts replace the
    stored ones by ``doc_id``; a device minute that no longer alerts (a late
    click) gets a tombstone.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        alert_batch(batch, batch_id, landed, alerts, quarantine)
    return run_each_batch(events, handle, checkpoint, available_now=available_now)


def alert_batch(batch: DataFrame, batch_id: int, landed: str, alerts: str, quarantine: str) -> None:
    """One micro-batch of :func:`stream_coupon_alerts`."""
    spark = batch.sparkSession
    parsed = parse_log_records(batch, EVENT_FIELDS).persist()
    _quarantine(parsed, "event", quarantine, batch_id)
    new = valid_records(parsed).dropDuplicates(["msg_offset"]).select(*EVENT_COLUMNS).persist()
    earlier = (read_batches(spark, landed, new.schema, text_columns=["log_date"])
               .where(F.col(BATCH) < batch_id).drop(BATCH))
    first_load = earlier.limit(1).count() == 0
    write_batch(new, landed, batch_id, partition_by=["log_date"])
    cached = [new, parsed]
    if first_load:
        # Nothing was stored before: every window is new, no tombstones.
        docs = coupon_alerts(new, WINDOW_MS, SLIDE_MS).select(*ALERT_COLUMNS, F.lit(False).alias("deleted"))
    else:
        touched = _touched_minutes(new).persist()
        # Earlier events are read back only for the event dates that can fall
        # in a touched window (partition pruning), so a batch's work does not
        # grow with the stream's age.
        dates = touched.select(F.explode(F.array(
            date_of_epoch_ms(F.col("minute") * 60_000 - WINDOW_MS),
            date_of_epoch_ms(F.col("minute") * 60_000 + 59_999)))).distinct().persist()
        minute = F.floor(F.col("ts") / 60_000).cast("bigint")
        related = (_of_dates(earlier, "log_date", dates)
                   .withColumn("minute", F.explode(F.sequence(minute, minute + WINDOW_MS // 60_000)))
                   .join(touched, ["mid", "minute"], "left_semi").drop("minute"))
        needed = new.unionByName(related).dropDuplicates(["msg_offset"]).persist()
        fresh = (coupon_alerts(needed, WINDOW_MS, SLIDE_MS)
                 .withColumn("minute", F.floor(F.col("ts") / 60_000).cast("bigint"))
                 .join(touched, ["mid", "minute"], "left_semi").persist())
        stored = _stored_alert_minutes(spark, alerts, batch_id, dates)
        gone = touched.join(stored, ["mid", "minute"], "left_semi").join(
            fresh.select("mid", "minute"), ["mid", "minute"], "left_anti").select(
            F.concat_ws("-", "mid", F.col("minute").cast("string")).alias("doc_id"), "mid",
            F.lit(None).cast("array<string>").alias("uids"), F.lit(None).cast("array<string>").alias("item_ids"),
            F.lit(None).cast("array<string>").alias("events"), F.lit(None).cast("bigint").alias("ts"),
            date_of_epoch_ms(F.col("minute") * 60_000).alias("alert_date"), F.lit(True).alias("deleted"))
        docs = fresh.select(*ALERT_COLUMNS, F.lit(False).alias("deleted")).unionByName(gone)
        cached += [fresh, needed, touched, dates]
    write_batch(docs, alerts, batch_id, partition_by=["alert_date"])
    for df in cached:
        df.unpersist()


def _stored_alert_minutes(spark: SparkSession, alerts: str, batch_id: int, dates: DataFrame) -> DataFrame:
    """(mid, minute) of alerts of some dates stored by earlier batches and still live;
    only these can need a tombstone."""
    written = read_batches(spark, alerts, ALERT_SCHEMA, text_columns=["alert_date"]).where(F.col(BATCH) < batch_id)
    live = latest_rows(_of_dates(written, "alert_date", dates), ["doc_id"]).where(~F.col("deleted"))
    return live.select("mid", F.floor(F.col("ts") / 60_000).cast("bigint").alias("minute"))


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alert documents: per doc_id the latest write, tombstones removed.
    The folder holds one subfolder per alert_date and is read as one table."""
    docs = latest_rows(read_batches(spark, alerts, ALERT_SCHEMA, text_columns=["alert_date"]), ["doc_id"])
    return docs.where(~F.col("deleted")).select(*ALERT_COLUMNS)


def coupon_alerts_stream_job(spark: SparkSession, data_dir: str, view: str = "coupon_alerts") -> DataFrame:
    """Run the alert stream over the event topic and return the alert
    documents, also registered as the temporary view ``view`` over all
    alert_date folders."""
    run = job_dir(spark, "coupon_alerts")
    stream_coupon_alerts(read_table_stream(spark, data_dir, "event_msgs"), f"{run}/events",
                         f"{run}/alerts", f"{run}/rejects", f"{run}/checkpoint")
    alerts = read_alerts(spark, f"{run}/alerts")
    alerts.createOrReplaceTempView(view)
    return alerts
