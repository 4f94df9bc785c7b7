"""Who buys: sales by buyers' gender and age, and the value of each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.aggregates import part_bounds
from shopflow.operators.graph import written
from shopflow.operators.relational import latest_by_key
from shopflow.plans.changes import ORDERS_CTE_SQL, order_images
from shopflow.plans.sales import number
from shopflow.plans.users import SALE_DETAILS_SQL, sale_details_job
from shopflow.tables import read_table


def buyer_profile(details: DataFrame) -> DataFrame:
    """Sales and buyers of each product by gender and ten years of age.

    Buyers whose gender or age isn't known form groups of their own, so the shares
    of a product add up to one.
    """
    groups = details.groupBy("sku_id", F.upper(F.trim("user_gender")).alias("gender"),
                             (F.floor(F.col("user_age") / 10) * 10).cast("int").alias("age_from"))
    sales = groups.agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("user_id").alias("buyers"))
    # A product has a few dozen groups at most.
    return sales.withColumn("share", F.col("sales") / F.sum("sales").over(Window.partitionBy("sku_id")))


def buyer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_profile(sale_details_job(spark, data_dir))


BUYER_PROFILE_SQL = f"""
WITH s AS ({SALE_DETAILS_SQL}),
g AS (SELECT sku_id, upper(trim(user_gender)) AS gender, CAST(floor(user_age / 10) * 10 AS INTEGER) AS age_from, user_id FROM s)
SELECT sku_id, gender, age_from, count(*) AS sales, count(DISTINCT user_id) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY sku_id) AS share
FROM g GROUP BY sku_id, gender, age_from
"""


def customer_value(orders: DataFrame) -> DataFrame:
    """Each customer's last order, number of orders and money spent, scored from 1 to 5.

    ``orders`` has one row per order: ``user_id, change_ts, total_amount`` (text). A
    score says in which fifth of all customers a value lies; equal values get equal
    scores. Customers are never sorted in one task: only the four values at which
    the fifths begin are looked for, and every customer is compared with them.
    """
    customers = written(orders.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.max("change_ts").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(number("total_amount", "decimal(18,2)")), F.lit(0)).cast("decimal(18,2)").alias("spent")), "customers")

    def fifth(value: str) -> Column:
        least = part_bounds(customers, value, 5).scalar()
        return sum((F.when(least[k] <= F.col(value), 1).otherwise(0) for k in range(4)), F.lit(1))

    return customers.select("*", fifth("last_order").alias("recency_score"), fifth("orders").alias("frequency_score"),
                            fifth("spent").alias("spend_score"))


def customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The last insert of each order is chosen among these columns only.
    used = order_images(read_table(spark, data_dir, "row_changes")).select("id", "change_seq", "row_index", "change_ts", "user_id", "total_amount")
    return customer_value(latest_by_key(used, ["id"], ["change_seq", "row_index"]))


CUSTOMER_VALUE_SQL = rf"""
WITH {ORDERS_CTE_SQL},
c AS (SELECT user_id, max(change_ts) AS last_order, count(*) AS orders,
             coalesce(sum(CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                               THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END), 0) AS spent
      FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS spend_score
FROM c
"""
