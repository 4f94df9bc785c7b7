"""Jobs over the app log topics (start-up and event records).

Topic tables carry ``msg_offset, kafka_partition, recv_ts, value``; a record
may be delivered more than once with the same offset. Parsing and validity
rules live in :mod:`shopflow.operators.records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import date_of_epoch_ms
from shopflow.operators.aggregates import ordered_list, sorted_distinct, totals_by_grain
from shopflow.operators.graph import written
from shopflow.operators.records import (
    EVENT_FIELDS,
    STARTUP_FIELDS,
    parse_json_text,
    parse_log_records,
    rejected_records,
    valid_records,
)
from shopflow.operators.relational import first_per_key
from shopflow.tables import read_table

EVENT_COLUMNS = ["msg_offset", *EVENT_FIELDS, "ts", "log_date", "log_hour"]
DEVICE_COLUMNS = ["log_date", "mid", *[f for f in STARTUP_FIELDS if f != "mid"],
                  "log_hour", "ts", "msg_offset"]


def once_per_offset(raw: DataFrame, keys: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One row per record: redelivered copies share an offset and are equal."""
    return raw.dropDuplicates(list(keys))


# -- event records ---------------------------------------------------------

def parse_events(raw: DataFrame) -> DataFrame:
    """Typed event records (one per offset) with UTC date and hour."""
    return valid_records(parse_log_records(once_per_offset(raw), EVENT_FIELDS)).select(*EVENT_COLUMNS)


def parse_event_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(read_table(spark, data_dir, "event_msgs"))


def _valid_sql(t: str) -> str:
    return f"""(CASE WHEN json_valid({t}.value) THEN (
  json_type({t}.value) = 'OBJECT'
  AND coalesce(json_type({t}.value, '$.mid') = 'VARCHAR' AND json_extract_string({t}.value, '$.mid') <> '', false)
  AND coalesce(json_type({t}.value, '$.ts') IN ('BIGINT', 'UBIGINT')
       OR (json_type({t}.value, '$.ts') = 'VARCHAR'
           AND regexp_full_match(json_extract_string({t}.value, '$.ts'), '[0-9]+')), false)
  AND TRY_CAST(json_extract_string({t}.value, '$.ts') AS BIGINT) IS NOT NULL) ELSE false END)"""


def _fields_sql(t: str, fields) -> str:
    return ", ".join(f"json_extract_string({t}.value, '$.{f}') AS {f}" for f in fields)


_TS_SQL = "CAST(json_extract_string(r.value, '$.ts') AS BIGINT)"

# Valid event records in portable SQL (used as a test oracle).
PARSE_EVENT_LOGS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (msg_offset) * FROM event_msgs),
p AS (SELECT r.msg_offset, {_fields_sql('r', EVENT_FIELDS)}, {_TS_SQL} AS ts
      FROM r WHERE {_valid_sql('r')})
SELECT *, strftime(to_timestamp(ts / 1000.0) AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date,
       strftime(to_timestamp(ts / 1000.0) AT TIME ZONE 'UTC', '%H') AS log_hour FROM p
"""


# -- rejects ---------------------------------------------------------------

def log_rejects(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Records of both topics that cannot be parsed into a usable record:
    ``topic, msg_offset, value`` with the text unchanged."""
    def rejects(raw, topic, fields):
        parsed = parse_log_records(once_per_offset(raw), fields)
        return rejected_records(parsed).select(F.lit(topic).alias("topic"), "msg_offset", "value")
    return rejects(startups, "startup", STARTUP_FIELDS).unionByName(rejects(events, "event", EVENT_FIELDS))


def log_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both topics' rejects to a quarantine table and return it."""
    from shopflow.session import run_dir
    from shopflow.sinks.files import write_files
    quarantine = run_dir(spark, "log_rejects")
    rejects = log_rejects(read_table(spark, data_dir, "startup_msgs"), read_table(spark, data_dir, "event_msgs"))
    write_files(rejects, quarantine, partition_by=["topic"])
    return spark.read.schema(rejects.schema).parquet(quarantine).select("topic", "msg_offset", "value")


LOG_REJECTS_SQL = f"""
SELECT 'startup' AS topic, msg_offset, value FROM (SELECT DISTINCT ON (msg_offset) * FROM startup_msgs) r
WHERE NOT coalesce({_valid_sql('r')}, false)
UNION ALL
SELECT 'event' AS topic, msg_offset, value FROM (SELECT DISTINCT ON (msg_offset) * FROM event_msgs) r
WHERE NOT coalesce({_valid_sql('r')}, false)
"""


# -- daily active devices --------------------------------------------------

def parse_startups(raw: DataFrame) -> DataFrame:
    """Valid start-up records with date and hour. Redelivered copies are kept:
    every consumer below reduces per key, where copies collapse."""
    return valid_records(parse_log_records(raw, STARTUP_FIELDS)).select(*DEVICE_COLUMNS)


def daily_active_devices(startups: DataFrame) -> DataFrame:
    """Each device's first start-up record of each UTC day.

    One row per ``(log_date, mid)``: the record with the smallest ``ts``, ties
    to the smallest ``msg_offset``, however late it arrived. A min-by
    aggregate, so a device with a large share of the records (a shared test
    device) is reduced map-side before the shuffle.
    """
    first = first_per_key(parse_startups(startups), ["log_date", "mid"], ["ts", "msg_offset"])
    return first.select(*DEVICE_COLUMNS)


def daily_active_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_devices(read_table(spark, data_dir, "startup_msgs"))


STARTUPS_CTE_SQL = f"""
r AS (SELECT DISTINCT ON (msg_offset) * FROM startup_msgs),
p AS (SELECT r.msg_offset, {_fields_sql('r', STARTUP_FIELDS)}, {_TS_SQL} AS ts
      FROM r WHERE {_valid_sql('r')}),
s AS (SELECT *, strftime(to_timestamp(ts / 1000.0) AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date,
             strftime(to_timestamp(ts / 1000.0) AT TIME ZONE 'UTC', '%H') AS log_hour FROM p)"""

DAILY_ACTIVE_DEVICES_SQL = f"""
WITH {STARTUPS_CTE_SQL}
SELECT log_date, mid, uid, appid, area, os, ch, type, vs, log_hour, ts, msg_offset
FROM s QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_offset) = 1
"""


def daily_active_counts(first_records: DataFrame) -> DataFrame:
    """Active devices per UTC day (``log_hour`` null), and per hour of each
    device's first record that day. Both grains come from one rollup over the
    first-record table, so the hourly rows of a day sum to its daily row."""
    out = totals_by_grain(first_records, "log_date", "log_hour", [F.count(F.lit(1)).alias("devices")])
    return out.select("log_date", "log_hour", F.col("devices").cast("bigint"))


def daily_active_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_counts(daily_active_devices_job(spark, data_dir))


DAILY_ACTIVE_COUNTS_SQL = f"""
WITH {STARTUPS_CTE_SQL},
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_offset) = 1)
SELECT log_date, NULL AS log_hour, count(*) AS devices FROM f GROUP BY log_date
UNION ALL
SELECT log_date, log_hour, count(*) AS devices FROM f GROUP BY log_date, log_hour
"""


def approx_daily_active_devices(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per UTC day with a HyperLogLog++ sketch.

    The sketch is merged map-side, so each day's state is a few kilobytes
    whatever the number of devices; ``rsd`` is the target relative standard
    deviation (1 % keeps estimates well inside a 3 % error bound).
    """
    valid = parse_startups(startups)
    return valid.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices"))


def approx_daily_active_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_devices(read_table(spark, data_dir, "startup_msgs"))


# -- device-day activity and event fields -----------------------------------

def device_day_activity(events: DataFrame) -> DataFrame:
    """Per ``(mid, log_date)``: sorted distinct coupon accounts and items, all
    event kinds ordered by ``(ts, msg_offset)``, and whether any item was
    clicked."""
    coupon = F.col("evid") == "coupon"
    return events.groupBy("mid", "log_date").agg(
        sorted_distinct(F.when(coupon, F.col("uid"))).alias("uids"),
        sorted_distinct(F.when(coupon, F.col("itemid"))).alias("item_ids"),
        ordered_list(F.col("evid"), F.col("ts"), F.col("msg_offset")).alias("events"),
        F.coalesce(F.max(F.col("evid") == "clickItem"), F.lit(False)).alias("clicked"))


def device_day_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_day_activity(parse_event_logs_job(spark, data_dir))


DEVICE_DAY_ACTIVITY_SQL = f"""
WITH e AS ({PARSE_EVENT_LOGS_SQL})
SELECT mid, log_date,
  coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), []) AS uids,
  coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
  coalesce(list(evid ORDER BY ts, msg_offset) FILTER (WHERE evid IS NOT NULL), []) AS events,
  coalesce(bool_or(evid = 'clickItem'), false) AS clicked
FROM e GROUP BY mid, log_date
"""


def explode_event_fields(events_raw: DataFrame) -> DataFrame:
    """One row per top-level JSON field of each valid event record."""
    valid = valid_records(parse_log_records(once_per_offset(events_raw), EVENT_FIELDS))
    return valid.select("msg_offset", F.explode(parse_json_text(F.col("value"))).alias("field", "value"))


def explode_event_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_event_fields(read_table(spark, data_dir, "event_msgs"))


EXPLODE_EVENT_FIELDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (msg_offset) * FROM event_msgs),
v AS (SELECT r.msg_offset, r.value FROM r WHERE {_valid_sql('r')}),
k AS (SELECT msg_offset, value, unnest(json_keys(value)) AS field FROM v)
SELECT msg_offset, field, json_extract_string(value, '$."' || field || '"') AS value FROM k
"""


# -- coupon-abuse alerts ----------------------------------------------------

def coupon_alerts(events: DataFrame, window_ms: int = 300_000, slide_ms: int = 5_000,
                  min_accounts: int = 3, bucket_ms: int = 3_600_000) -> DataFrame:
    """Devices where ``min_accounts`` or more accounts took coupons within one
    sliding window without any item click, at most one alert per device and
    minute.

    Windows are ``window_ms`` long, start every ``slide_ms`` from the epoch and
    are half-open on ``ts``. An alert is stamped with its window end; of the
    alerts of one device and minute the latest is kept, under the id
    ``mid-minute``.

    Plan: each task first reduces a device's coupons and clicks to the distinct
    accounts and items of every slide. A window's contents only change where
    a slide with any of them enters or leaves it, so windows are evaluated at
    those *breakpoints* only (about four per slide instead of one row per
    window it falls in). Each breakpoint merges the slides of the following
    window with a range-framed window function. Work is partitioned by device and
    ``bucket_ms`` of window start, events near a bucket start being copied
    into the previous bucket, so a busy device is spread over many tasks.
    Consecutive breakpoints bound segments of identical windows; alerting
    segments give each minute's latest alerting window end directly. The full
    event list is fetched only for the kept alerts, by an equi-join on
    (device, slide pane).
    """
    if window_ms % slide_ms or bucket_ms % slide_ms or 60_000 % slide_ms:
        raise ValueError("window, bucket and minute must be multiples of the slide")
    span = window_ms // slide_ms          # slide panes per window
    per_bucket = bucket_ms // slide_ms    # slide panes per bucket
    coupon = F.col("evid") == "coupon"
    pane = F.floor(F.col("ts") / slide_ms).cast("bigint")
    # One row per device and pane: however busy a device is, an hour has few of them.
    relevant = (events.where(coupon | (F.col("evid") == "clickItem")).groupBy("mid", pane.alias("pos"))
                .agg(F.max(F.col("evid") == "clickItem").alias("click"), F.collect_set(F.when(coupon, F.col("uid"))).alias("cu"),
                     F.collect_set(F.when(coupon, F.col("itemid"))).alias("ci")))
    first_start = F.col("pos") - (span - 1)
    buckets_of = F.array_distinct(F.array(F.floor(first_start / per_bucket), F.floor(F.col("pos") / per_bucket)))
    event_rows = relevant.select("*", F.explode(buckets_of.cast("array<bigint>")).alias("bucket"),
                                 F.lit(False).alias("is_break"))
    starts = relevant.select("mid", F.explode(F.array(
        first_start, F.col("pos") + 1,
        F.floor(first_start / per_bucket) * per_bucket, F.floor(F.col("pos") / per_bucket) * per_bucket
    ).cast("array<bigint>")).alias("pos")).distinct()
    break_rows = starts.select("mid", "pos", F.lit(None).cast("boolean").alias("click"),
                               F.lit(None).cast("array<string>").alias("cu"), F.lit(None).cast("array<string>").alias("ci"),
                               F.floor(F.col("pos") / per_bucket).cast("bigint").alias("bucket"),
                               F.lit(True).alias("is_break"))
    ahead = Window.partitionBy("mid", "bucket").orderBy("pos").rangeBetween(0, span - 1)
    evaluated = event_rows.unionByName(break_rows).select(
        "mid", "bucket", "pos", "is_break",
        F.coalesce(F.max("click").over(ahead), F.lit(False)).alias("clicked"),
        F.array_distinct(F.flatten(F.collect_list("cu").over(ahead))).alias("uids"),
        F.array_distinct(F.flatten(F.collect_list("ci").over(ahead))).alias("items")).where("is_break")
    following = Window.partitionBy("mid", "bucket").orderBy("pos")
    segments = evaluated.withColumn(
        "seg_end", F.coalesce(F.lead("pos").over(following), (F.col("bucket") + 1) * per_bucket))
    alerting = segments.where(~F.col("clicked") & (F.size("uids") >= min_accounts))
    first_end = F.col("pos") * slide_ms + window_ms
    last_end = (F.col("seg_end") - 1) * slide_ms + window_ms
    minutes = alerting.select(
        "mid", "uids", "items", last_end.alias("last_end"),
        F.explode(F.sequence(F.floor(first_end / 60_000), F.floor(last_end / 60_000))).alias("minute"))
    ends = minutes.withColumn("ts", F.least(F.col("last_end"), F.col("minute") * 60_000 + (60_000 - slide_ms)))
    kept = (ends.groupBy("mid", "minute")
            .agg(F.max_by(F.struct("ts", "uids", "items"), F.col("ts")).alias("a"))
            .select("mid", F.col("minute").cast("bigint").alias("minute"), "a.*")
            .withColumn("start_pane", (F.col("ts") - window_ms) / slide_ms).withColumn(
                "start_pane", F.col("start_pane").cast("bigint")))
    alert_panes = kept.select("mid", "start_pane", F.explode(
        F.sequence(F.col("start_pane"), F.col("start_pane") + (span - 1))).alias("pane"))
    with_pane = events.select("mid", pane.alias("pane"), "ts", "msg_offset", "evid")
    listed = (alert_panes.join(with_pane, ["mid", "pane"])
              .groupBy("mid", "start_pane")
              .agg(ordered_list(F.col("evid"), F.col("ts"), F.col("msg_offset")).alias("events")))
    return kept.join(listed, ["mid", "start_pane"]).select(
        F.concat_ws("-", "mid", F.col("minute").cast("string")).alias("doc_id"), "mid",
        F.sort_array("uids").alias("uids"), F.sort_array("items").alias("item_ids"), "events",
        F.col("ts").cast("bigint").alias("ts"), date_of_epoch_ms("ts").alias("alert_date"))


def coupon_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over the whole event log, which is parsed once and then read several times."""
    events = parse_event_logs_job(spark, data_dir).select("mid", "ts", "msg_offset", "evid", "uid", "itemid")
    return written(coupon_alerts(written(events, "parsed_events")), "alerts")


COUPON_ALERTS_SQL = f"""
WITH e AS ({PARSE_EVENT_LOGS_SQL}),
w AS (SELECT e.*, (CAST(floor(ts / 5000) AS BIGINT) - k) AS sp FROM e, range(0, 60) t(k)),
g AS (SELECT mid, sp,
        list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
        coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
        list(evid ORDER BY ts, msg_offset) FILTER (WHERE evid IS NOT NULL) AS events,
        coalesce(bool_or(evid = 'clickItem'), false) AS clicked
      FROM w GROUP BY mid, sp),
a AS (SELECT *, sp * 5000 + 300000 AS ts FROM g WHERE NOT clicked AND len(uids) >= 3)
SELECT mid || '-' || CAST(ts // 60000 AS VARCHAR) AS doc_id, mid, uids, item_ids, events, ts,
       strftime(to_timestamp(ts / 1000.0) AT TIME ZONE 'UTC', '%Y-%m-%d') AS alert_date
FROM a QUALIFY row_number() OVER (PARTITION BY mid, ts // 60000 ORDER BY ts DESC) = 1
"""


# -- stage counts ----------------------------------------------------------------

def stage_counts(startups: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Row counts per batch at three stages of the daily-active pipeline:
    ``received`` (every delivered record), ``unseen`` (valid records whose
    device-day was not seen in an earlier batch) and ``first_per_device``
    (after removing repeats of a device-day within the batch).

    Valid records are first counted per (device-day, batch), which reduces a
    busy device map-side; each device-day's first batch is then a window
    minimum over those few rows, and the stage counts are sums over them.
    Long format (one row per batch and stage), built by a union.
    """
    received = startups.groupBy(batch_col).agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("stage", F.lit("received"))
    valid = valid_records(parse_log_records(startups, STARTUP_FIELDS))
    per_batch = valid.groupBy("log_date", "mid", batch_col).agg(F.count(F.lit(1)).alias("n"))
    first = per_batch.withColumn("_first", F.min(batch_col).over(Window.partitionBy("log_date", "mid"))) \
        .where(F.col(batch_col) == F.col("_first"))
    stages = first.groupBy(batch_col).agg(F.sum("n").alias("unseen"), F.count(F.lit(1)).alias("first_per_device"))
    counted = stages.select(batch_col, F.explode(F.array(
        F.struct(F.lit("unseen").alias("stage"), F.col("unseen").alias("rows")),
        F.struct(F.lit("first_per_device").alias("stage"), F.col("first_per_device").alias("rows")))).alias("s"))
    return received.unionByName(counted.select(batch_col, "s.rows", "s.stage")).select(batch_col, "stage", "rows")


def startup_stage_counts_job(spark: SparkSession, data_dir: str, batch_interval: str = "1 hour") -> DataFrame:
    """Stage counts where each ``batch_interval`` of broker receive time is
    one batch (the rows one micro-batch of that interval would receive)."""
    raw = read_table(spark, data_dir, "startup_msgs")
    batched = raw.withColumn("batch", F.window("recv_ts", batch_interval).start)
    return stage_counts(batched)


# -- new and returning devices ---------------------------------------------------

def daily_new_devices(first_records: DataFrame) -> DataFrame:
    """Per UTC day: active devices, devices active for the first time ever,
    and returning devices (active that day and on some earlier day).

    From the daily-active table: each device's first day comes from one
    aggregation by device, then both counts from one aggregation by day
    over the device-day rows joined to that first day.
    """
    firsts = first_records.groupBy("mid").agg(F.min("log_date").alias("_first_day"))
    days = first_records.select("log_date", "mid").join(firsts, "mid")
    return days.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("log_date") == F.col("_first_day")).alias("new_devices")
    ).select("log_date", F.col("active").cast("bigint"), F.col("new_devices").cast("bigint"),
             (F.col("active") - F.col("new_devices")).cast("bigint").alias("returning"))


def daily_new_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_new_devices(daily_active_devices_job(spark, data_dir))


DAILY_NEW_DEVICES_SQL = f"""
WITH {STARTUPS_CTE_SQL},
d AS (SELECT DISTINCT log_date, mid FROM s),
f AS (SELECT mid, min(log_date) AS first_day FROM d GROUP BY mid)
SELECT log_date, count(*) AS active, count(*) FILTER (WHERE log_date = first_day) AS new_devices,
       count(*) FILTER (WHERE log_date > first_day) AS returning
FROM d JOIN f USING (mid) GROUP BY log_date
"""
