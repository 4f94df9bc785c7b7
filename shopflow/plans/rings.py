"""Rings of devices and accounts that coupon-abuse alerts tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.graph import components
from shopflow.plans.logs import COUPON_ALERTS_SQL, coupon_alerts_job


def coupon_abuse_rings(alerts: DataFrame) -> DataFrame:
    """Every device and account of an alert, with the ring it belongs to.

    An alert links its device (``mid``) to each of its accounts (``uids``); a ring is
    all that links connect, however long the chain. It is named after its first device.
    """
    # Members are told apart by their first letter. Devices sort first, so that the
    # smallest member of a ring is its first device.
    device = F.concat(F.lit("0"), "mid")
    links = alerts.select(device.alias("device"), F.explode("uids").alias("uid")).select("device", F.concat(F.lit("1"), "uid").alias("account"))
    raised = alerts.groupBy(device.alias("node")).agg(F.count(F.lit(1)).alias("alerts"))
    members = components(links).join(raised, "node", "left").withColumn("is_device", F.col("node").startswith("0"))
    rings = members.groupBy("root").agg(
        F.count_if("is_device").alias("ring_devices"), F.count_if(~F.col("is_device")).alias("ring_accounts"), F.sum("alerts").alias("ring_alerts"))
    return members.join(rings, "root").select(
        F.when(F.col("is_device"), "device").otherwise("account").alias("member_type"), F.substring("node", 2, 2**31 - 1).alias("member"),
        F.substring("root", 2, 2**31 - 1).alias("ring_id"), "ring_devices", "ring_accounts", "ring_alerts")


def coupon_abuse_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon_abuse_rings(coupon_alerts_job(spark, data_dir))


COUPON_ABUSE_RINGS_SQL = f"""
WITH RECURSIVE a AS MATERIALIZED ({COUPON_ALERTS_SQL}),
l AS MATERIALIZED (SELECT DISTINCT mid, unnest(uids) AS uid FROM a),
near AS MATERIALIZED (SELECT DISTINCT x.mid AS a, y.mid AS b FROM l x JOIN l y USING (uid)),
r(a, b) AS (SELECT mid, mid FROM l UNION SELECT r.a, near.b FROM r JOIN near ON r.b = near.a),
d AS (SELECT a AS mid, min(b) AS ring_id FROM r GROUP BY a),
m AS (SELECT DISTINCT 'device' AS member_type, mid AS member, ring_id FROM d
      UNION ALL SELECT DISTINCT 'account', uid, ring_id FROM l JOIN d USING (mid)),
n AS (SELECT ring_id, count(*) AS alerts FROM a JOIN d USING (mid) GROUP BY ring_id)
SELECT member_type, member, ring_id, count(*) FILTER (WHERE member_type = 'device') OVER ring AS ring_devices,
       count(*) FILTER (WHERE member_type = 'account') OVER ring AS ring_accounts, alerts AS ring_alerts
FROM m JOIN n USING (ring_id) WINDOW ring AS (PARTITION BY ring_id)
"""
