"""How visitors and devices move: page transitions, the category funnel,
products clicked in a session, returning devices and alerts by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.relational import tasks_for
from shopflow.plans.logs import (
    COUPON_ALERTS_SQL,
    DAILY_ACTIVE_DEVICES_SQL,
    STARTUPS_CTE_SQL,
    coupon_alerts_job,
    parse_startups,
)
from shopflow.plans.visits import NOT_A_CLICK
from shopflow.tables import read_table


def page_flow(visits: DataFrame) -> DataFrame:
    """How often visitors go from one page straight to another.

    A view is a distinct session, second and page. Views are put in order within
    each hour of a session, and the hours are then joined end to start, so that
    a crawler's endless session is never sorted in one task. The longer the log, the
    more tasks share it, so that none needs more memory.
    """
    tasks = tasks_for(visits)
    views = (visits.select("session_id", F.substring("action_time", 1, 13).alias("hour"), "action_time", "page_id")
             .repartition(tasks, "session_id", "hour").distinct())
    in_hour = Window.partitionBy("session_id", "hour").orderBy("action_time", "page_id")
    within = views.select(F.col("page_id").alias("from_page"), F.lead("page_id").over(in_hour).alias("to_page"))
    at = F.struct("action_time", "page_id")
    hours = views.groupBy("session_id", "hour").agg(F.min(at)["page_id"].alias("first"), F.max(at)["page_id"].alias("last"))
    between = hours.repartition(tasks, "session_id").select(F.col("last").alias("from_page"),
                           F.lead("first").over(Window.partitionBy("session_id").orderBy("hour")).alias("to_page"))
    steps = within.union(between).where("to_page IS NOT NULL").groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    seen = views.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("from_views"))
    return steps.join(seen, "from_page").select("from_page", "to_page", "transitions", "from_views",
                                                (F.col("transitions") / F.col("from_views")).alias("rate"))


def page_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_flow(read_table(spark, data_dir, "visit_actions"))


PAGE_FLOW_SQL = """
WITH v AS (SELECT DISTINCT session_id, action_time, page_id FROM visit_actions),
s AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page FROM v),
n AS (SELECT page_id, count(*) AS views FROM v GROUP BY page_id)
SELECT s.page_id AS from_page, to_page, count(*) AS transitions, any_value(views) AS from_views, count(*) / any_value(views) AS rate
FROM s JOIN n USING (page_id) WHERE to_page IS NOT NULL GROUP BY s.page_id, to_page
"""


def category_funnel(visits: DataFrame) -> DataFrame:
    """Clicks, ordered and paid products per category, in one pass over the log."""
    def listed(column: str, stage: str):
        ids = F.filter(F.split(F.coalesce(column, F.lit("")), ","), lambda x: x.rlike(r"^[0-9]+\z"))
        return F.transform(ids, lambda x: F.struct(x.try_cast("bigint").alias("category_id"), F.lit(stage).alias("stage")))

    clicked = F.filter(F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("stage"))),
                       lambda x: x["category_id"] != NOT_A_CLICK)
    steps = visits.select(F.explode(F.concat(clicked, listed("order_category_ids", "order"), listed("pay_category_ids", "pay"))).alias("step"))
    return steps.where("step.category_id IS NOT NULL").groupBy("step.category_id").agg(
        *[F.count_if(F.col("step.stage") == stage).alias(name)
          for stage, name in (("click", "clicks"), ("order", "ordered"), ("pay", "paid"))])


def category_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_funnel(read_table(spark, data_dir, "visit_actions"))


CATEGORY_FUNNEL_SQL = """
WITH s AS (SELECT click_category_id AS c, 1 AS stage FROM visit_actions WHERE click_category_id <> -1
           UNION ALL SELECT TRY_CAST(x AS BIGINT), 2 FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM visit_actions) WHERE regexp_full_match(x, '[0-9]+')
           UNION ALL SELECT TRY_CAST(x AS BIGINT), 3 FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM visit_actions) WHERE regexp_full_match(x, '[0-9]+'))
SELECT c AS category_id, count(*) FILTER (WHERE stage = 1) AS clicks, count(*) FILTER (WHERE stage = 2) AS ordered,
       count(*) FILTER (WHERE stage = 3) AS paid FROM s WHERE c IS NOT NULL GROUP BY c
"""


def session_clicks(visits: DataFrame) -> DataFrame:
    """Clicks per session, hour and product."""
    return (visits.where(F.col("click_product_id") != NOT_A_CLICK)
            .groupBy("session_id", F.substring("action_time", 1, 13).alias("action_hour"), F.col("click_product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def hot_products(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products of each session and hour, ties included."""
    order = Window.partitionBy("session_id", "action_hour").orderBy(F.desc("clicks"))
    return (clicks.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= n)
            .select("session_id", "action_hour", "product_id", "clicks", "rank"))


HOT_PRODUCTS_BY_SESSION_SQL = """
SELECT session_id, substr(action_time, 1, 13) AS action_hour, click_product_id AS product_id, count(*) AS clicks,
       rank() OVER (PARTITION BY session_id, substr(action_time, 1, 13) ORDER BY count(*) DESC) AS rank
FROM visit_actions WHERE click_product_id <> -1
GROUP BY session_id, substr(action_time, 1, 13), click_product_id QUALIFY rank <= 3
"""


def device_retention(startups: DataFrame) -> DataFrame:
    """Share of each day's new devices that were active again on each later day."""
    active = parse_startups(startups).select("log_date", "mid").distinct()
    since = active.withColumn("first_date", F.min("log_date").over(Window.partitionBy("mid")))
    days = since.groupBy("first_date", "log_date").agg(F.count(F.lit(1)).alias("devices"))
    # A cohort's size is the number of its devices on its own first day.
    size = F.max(F.when(F.col("log_date") == F.col("first_date"), F.col("devices"))).over(Window.partitionBy("first_date"))
    offset = F.date_diff(F.col("log_date").try_cast("date"), F.col("first_date").try_cast("date"))
    return days.select("first_date", offset.alias("day_offset"), size.alias("cohort_size"), "devices",
                       (F.col("devices") / size).alias("retention"))


def device_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_retention(read_table(spark, data_dir, "startup_msgs"))


DEVICE_RETENTION_SQL = f"""
WITH a AS ({DAILY_ACTIVE_DEVICES_SQL}),
f AS (SELECT mid, min(log_date) AS first_date FROM a GROUP BY mid),
n AS (SELECT first_date, count(*) AS cohort_size FROM f GROUP BY first_date)
SELECT first_date, date_diff('day', CAST(first_date AS DATE), CAST(log_date AS DATE)) AS day_offset,
       any_value(cohort_size) AS cohort_size, count(*) AS devices, count(*) / any_value(cohort_size) AS retention
FROM a JOIN f USING (mid) JOIN n USING (first_date) GROUP BY first_date, log_date
"""


def alert_rate_by_area(alerts: DataFrame, startups: DataFrame) -> DataFrame:
    """Alerts per day and area, in total and per active device.

    A device's area is that of its latest start-up so far, so a device that
    didn't start on the day of an alert keeps the area it was last seen in.
    Everything is first reduced to one row per device and day.
    """
    seen = parse_startups(startups).groupBy("mid", F.col("log_date").alias("alert_date")).agg(
        F.max(F.when(F.col("area").isNotNull(), F.struct("ts", "area"))).alias("last"), F.lit(1).alias("active"), F.lit(0).cast("bigint").alias("alerts"))
    raised = alerts.groupBy("mid", "alert_date").agg(F.count(F.lit(1)).alias("alerts"))
    days = seen.unionByName(raised, allowMissingColumns=True).groupBy("mid", "alert_date").agg(
        F.max("last").alias("last"), F.max("active").alias("active"), F.sum("alerts").alias("alerts"))
    so_far = Window.partitionBy("mid").orderBy("alert_date").rowsBetween(Window.unboundedPreceding, 0)
    placed = days.withColumn("area", F.max("last").over(so_far)["area"])
    totals = placed.groupBy("alert_date", "area").agg(
        F.sum("alerts").alias("alerts"), F.count_if(F.col("alerts") > 0).alias("alerting_devices"), F.count("active").alias("active_devices"))
    return totals.withColumn("alert_rate", F.try_divide("alerts", "active_devices"))


def alert_rate_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts by area over both start-up topics, late uploads included."""
    startups = read_table(spark, data_dir, "startup_msgs").unionByName(read_table(spark, data_dir, "startup_backfill"))
    return alert_rate_by_area(coupon_alerts_job(spark, data_dir), startups)


_STARTS_SQL = f"(WITH {STARTUPS_CTE_SQL} SELECT mid, area, ts, log_date FROM s)"

ALERT_RATE_BY_AREA_SQL = f"""
WITH alerts AS ({COUPON_ALERTS_SQL}),
starts AS (FROM {_STARTS_SQL} UNION ALL FROM {_STARTS_SQL.replace("startup_msgs", "startup_backfill")}),
k AS (SELECT mid, log_date AS d FROM starts UNION SELECT mid, alert_date FROM alerts),
p AS (SELECT k.mid, k.d, (SELECT arg_max(s.area, (s.ts, s.area)) FROM starts s WHERE s.mid = k.mid AND s.log_date <= k.d AND s.area IS NOT NULL) AS area,
             (SELECT count(*) FROM alerts a WHERE a.mid = k.mid AND a.alert_date = k.d) AS alerts,
             EXISTS (SELECT 1 FROM starts s WHERE s.mid = k.mid AND s.log_date = k.d) AS active FROM k)
SELECT d AS alert_date, area, sum(alerts) AS alerts, count(*) FILTER (WHERE alerts > 0) AS alerting_devices,
       count(*) FILTER (WHERE active) AS active_devices, sum(alerts) / nullif(count(*) FILTER (WHERE active), 0) AS alert_rate
FROM p GROUP BY d, area
"""
