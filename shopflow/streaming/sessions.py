"""App sessions of devices, kept current while the log topics arrive.

Two records of one device in the same half hour always belong to one session, as its
gap is half an hour too. So each micro-batch is reduced to a row per device and half
hour, which add up however late they come; sessions are put together from these few
rows, never from all records of a busy device.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.records import parse_log_records, valid_records
from shopflow.plans.logs import PARSE_EVENT_LOGS_SQL, STARTUPS_CTE_SQL
from shopflow.session import job_dir
from shopflow.sinks.upsert import BATCH, read_batches, write_batch
from shopflow.streaming.logs import not_landed
from shopflow.streaming.runner import run_each_batch
from shopflow.tables import read_table_stream

GAP_MS = 1_800_000
COUNTS = ("starts", "events", "clicks", "carts")
LANDED = "topic STRING, msg_offset BIGINT"
PANES = f"mid STRING, pane BIGINT, first BIGINT, last BIGINT, {', '.join(f'{c} BIGINT' for c in COUNTS)}"
ACCOUNTS = "mid STRING, pane BIGINT, uid STRING"


def session_panes(records: DataFrame, gap_ms: int = GAP_MS) -> tuple[DataFrame, DataFrame]:
    """Counts of each device and stretch of ``gap_ms``, and the accounts seen in each."""
    below_zero = F.when(F.col("ts") % gap_ms < 0, 1).otherwise(0)
    placed = records.withColumn("pane", F.expr(f"ts div {gap_ms}") - below_zero)
    event = F.col("topic") == "event"
    panes = placed.groupBy("mid", "pane").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_if(~event).alias("starts"), F.count_if(event).alias("events"),
        F.count_if(event & (F.col("evid") == "clickItem")).alias("clicks"), F.count_if(event & (F.col("evid") == "addCart")).alias("carts"))
    return panes, placed.where("uid IS NOT NULL").select("mid", "pane", "uid").distinct()


def sessions_of(panes: DataFrame, accounts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions from the panes and accounts of any number of batches."""
    panes = panes.groupBy("mid", "pane").agg(F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in COUNTS])
    by_time = Window.partitionBy("mid").orderBy("pane")
    # Clocks can be so wrong that a gap doesn't fit a number.
    starts = F.coalesce(F.try_subtract("first", F.lag("last").over(by_time)) > gap_ms, F.lit(True))
    placed = panes.withColumn("start_ts", F.when(starts, F.col("first"))).withColumn("start_ts", F.max("start_ts").over(by_time))
    known = (accounts.distinct().join(placed.select("mid", "pane", "start_ts"), ["mid", "pane"])
             .groupBy("mid", "start_ts").agg(F.count_distinct("uid").alias("accounts")))
    sessions = placed.groupBy("mid", "start_ts").agg(F.max("last").alias("end_ts"), *[F.sum(c).alias(c) for c in COUNTS])
    return sessions.join(known, ["mid", "start_ts"], "left").select(
        "mid", "start_ts", "end_ts", *COUNTS, F.coalesce("accounts", F.lit(0).cast("bigint")).alias("accounts"))


def stream_sessions(topics: dict[str, DataFrame], run: str):
    """Add what is new in the topics to the panes under ``run``.

    A record counts once per topic and offset, also if it is delivered again in a later
    run. Records of the topic ``event`` are events, all others are start-ups.
    """
    records = reduce(DataFrame.unionByName, [stream.select(F.lit(topic).alias("topic"), "msg_offset", "value") for topic, stream in topics.items()])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = not_landed(batch.dropDuplicates(["topic", "msg_offset"]).persist(), f"{run}/landed", LANDED, batch_id)
        valid = valid_records(parse_log_records(fresh, ("mid", "uid", "evid"))).persist()
        panes, accounts = session_panes(valid)
        write_batch(panes, f"{run}/panes", batch_id)
        write_batch(accounts, f"{run}/accounts", batch_id)
        write_batch(valid.select("topic", "msg_offset"), f"{run}/landed", batch_id, ["topic"])
        valid.unpersist()
    return run_each_batch(records, handle, f"{run}/checkpoint")


def read_sessions(spark: SparkSession, run: str) -> DataFrame:
    return sessions_of(read_batches(spark, f"{run}/panes", PANES).drop(BATCH), read_batches(spark, f"{run}/accounts", ACCOUNTS).drop(BATCH))


def app_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over both start-up topics and the events."""
    run = job_dir(spark, "app_sessions")
    tables = {"startup": "startup_msgs", "backfill": "startup_backfill", "event": "event_msgs"}
    stream_sessions({topic: read_table_stream(spark, data_dir, table) for topic, table in tables.items()}, run)
    return read_sessions(spark, run)


_STARTS_SQL = f"(WITH {STARTUPS_CTE_SQL} SELECT mid, uid, ts, NULL AS evid, 1 AS starts FROM s)"

APP_SESSIONS_SQL = f"""
WITH r AS (FROM {_STARTS_SQL} UNION ALL FROM {_STARTS_SQL.replace("startup_msgs", "startup_backfill")}
           UNION ALL SELECT mid, uid, ts, evid, 0 FROM ({PARSE_EVENT_LOGS_SQL})),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > {GAP_MS}, true) AS new FROM r),
s AS (SELECT *, max(ts) FILTER (WHERE new) OVER (PARTITION BY mid ORDER BY ts) AS start_ts FROM g)
SELECT mid, start_ts, max(ts) AS end_ts, sum(starts) AS starts, sum(1 - starts) AS events, count(*) FILTER (WHERE evid = 'clickItem') AS clicks,
       count(*) FILTER (WHERE evid = 'addCart') AS carts, count(DISTINCT uid) AS accounts
FROM s GROUP BY mid, start_ts
"""
