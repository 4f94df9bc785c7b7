"""How visitors find products: what searches lead to, and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.graph import written
from shopflow.operators.text import phrase
from shopflow.plans.visits import NOT_A_CLICK
from shopflow.tables import read_table


def search_conversion(visits: DataFrame) -> DataFrame:
    """Searches of each phrase, and the clicks, orders and payments that followed.

    An action belongs to the latest search of its session so far, or to the null
    phrase if there was none. Actions are put in order within each hour of a session,
    and each hour starts with the last search of the hours before, so that a
    crawler's endless session is never sorted in one task.
    """
    steps = ("clicks", "orders", "payments")
    actions = visits.select(
        "session_id", F.substring("action_time", 1, 13).alias("hour"), "action_time", F.nullif(phrase(F.col("search_keyword")), F.lit("")).alias("phrase"),
        (F.col("click_product_id") != NOT_A_CLICK).alias("clicks"), F.col("order_product_ids").isNotNull().alias("orders"),
        F.col("pay_product_ids").isNotNull().alias("payments"))
    moments = actions.groupBy("session_id", "hour", "action_time").agg(F.max("phrase").alias("phrase"), *[F.count_if(c).alias(c) for c in steps])
    in_hour = Window.partitionBy("session_id", "hour").orderBy("action_time").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    searched_at = F.when(F.col("phrase").isNotNull(), F.col("action_time"))
    hours = (moments.groupBy("session_id", "hour").agg(F.max_by("phrase", searched_at).alias("last"))
             .select("session_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before")))
    led = (moments.withColumn("phrase", F.last("phrase", ignorenulls=True).over(in_hour)).where("clicks + orders + payments > 0")
           .join(hours, ["session_id", "hour"]).select(F.coalesce("phrase", "before").alias("phrase"), F.lit(0).alias("searches"), *steps))
    searched = actions.where("phrase IS NOT NULL").select("phrase", F.lit(1).alias("searches"), *[F.lit(0).alias(c) for c in steps])
    totals = led.unionByName(searched).groupBy("phrase").agg(*[F.sum(c).alias(c) for c in ("searches", *steps)])
    return totals.withColumn("order_rate", F.try_divide("orders", "searches"))


def search_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_conversion(read_table(spark, data_dir, "visit_actions"))


SEARCH_CONVERSION_SQL = r"""
WITH v AS (SELECT *, nullif(trim(regexp_replace(lower(search_keyword), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS phrase FROM visit_actions),
s AS (SELECT session_id, action_time, max(phrase) AS phrase FROM v WHERE phrase IS NOT NULL GROUP BY ALL),
e AS (SELECT s.phrase, 0 AS searches, CAST(click_product_id <> -1 AS INT) AS clicks, CAST(order_product_ids IS NOT NULL AS INT) AS orders,
             CAST(pay_product_ids IS NOT NULL AS INT) AS payments
      FROM v ASOF LEFT JOIN s ON v.session_id = s.session_id AND v.action_time >= s.action_time
      WHERE click_product_id <> -1 OR order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL
      UNION ALL SELECT phrase, 1, 0, 0, 0 FROM v WHERE phrase IS NOT NULL)
SELECT phrase, sum(searches), sum(clicks), sum(orders), sum(payments), sum(orders) / nullif(sum(searches), 0) FROM e GROUP BY phrase
"""


# -- recommendations ----------------------------------------------------------------

# The first part of a product's list of similar ones is shorter than twice this, each later one twice as long.
NEAREST = 50


def similar_products(clicks: DataFrame) -> DataFrame:
    """Products clicked in one session, from each side: ``product_id, candidate, score``.

    ``score`` is the number of sessions with both, divided by that with either. Pairs
    grow with the length of single sessions, not with a product's popularity.
    """
    baskets = written(clicks.select("session_id", "product_id").distinct(), "baskets")
    sessions = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.join(baskets.withColumnRenamed("product_id", "candidate"), "session_id").where("product_id < candidate")
             .groupBy("product_id", "candidate").agg(F.count(F.lit(1)).alias("both")))
    scored = (pairs.join(sessions, "product_id").join(sessions.select(F.col("product_id").alias("candidate"), F.col("n").alias("m")), "candidate")
              .select("product_id", "candidate", (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("score")))
    scored = written(scored, "similar_products")
    return scored.union(scored.select("candidate", "product_id", "score"))


def worthwhile_candidates(clicked: DataFrame, similar: DataFrame, n: int, nearest: int = NEAREST) -> DataFrame:
    """Similar products that can be among the best ``n`` new ones of a user, once for each clicked one they are similar to.

    A user who clicked ``m`` products needs only the ``n + m - 1`` most similar ones of each: at
    least ``n`` of them are new to the user and at least as good as all that follow. The last
    of these also bounds what the user can get, so that worse products of the other lists
    are left out before they are shuffled. Lists are joined in parts, of which few users
    need more than the first; ``nearest`` sets their size and never changes the result.
    """
    def part(place: str):
        return F.greatest(F.floor(F.log2(F.col(place) / nearest)), F.lit(0)).cast("int")

    standing = F.struct("score", (-F.col("candidate")).alias("id"))
    users = clicked.groupBy("user_id").agg((F.count(F.lit(1)) + n - 1).cast("int").alias("reach"))
    reaching = written(clicked.join(users, "user_id"), "reaching")
    bounds = (reaching.join(similar.withColumnRenamed("place", "reach"), ["product_id", "reach"])
              .groupBy("user_id").agg(F.max(standing).alias("bound")))
    wanted = reaching.join(bounds, "user_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), part("reach"))))
    return (wanted.join(similar.withColumn("part", part("place")), ["product_id", "part"])
            .where((F.col("place") <= F.col("reach")) & (F.col("bound").isNull() | (standing >= F.col("bound"))))
            .select("user_id", "product_id", "candidate", "score"))


def product_recommendations(visits: DataFrame, n: int = 10, nearest: int = NEAREST) -> DataFrame:
    """``n`` products for every visitor, each explained by the most similar one they clicked."""
    clicks = visits.where(F.col("click_product_id") != NOT_A_CLICK).select("user_id", "session_id", F.col("click_product_id").alias("product_id"))
    clicked = written(clicks.select("user_id", "product_id").distinct(), "clicked")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("score"), "candidate"))
    similar = written(similar_products(clicks).withColumn("place", place), "nearest_products")
    found = worthwhile_candidates(clicked, similar, n, nearest).groupBy("user_id", "candidate").agg(
        F.max(F.struct("score", (-F.col("product_id")).alias("because"))).alias("best"))
    new = found.join(clicked.withColumnRenamed("product_id", "candidate"), ["user_id", "candidate"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("best.score"), "candidate")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "user_id", F.col("candidate").alias("product_id"), "rank", "best.score", (-F.col("best.because")).alias("because_of"))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, data_dir, "visit_actions")).select("user_id", "product_id", "rank", "score", "because_of")


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT session_id, click_product_id AS p FROM visit_actions WHERE click_product_id <> -1),
c AS (SELECT DISTINCT user_id, click_product_id AS p FROM visit_actions WHERE click_product_id <> -1),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
s AS (SELECT x.p AS p, y.p AS q, count(*) / (any_value(n.n) + any_value(m.n) - count(*)) AS score
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.p <> y.p JOIN n ON n.p = x.p JOIN n m ON m.p = y.p GROUP BY x.p, y.p),
f AS (SELECT user_id, q, score, c.p AS because_of FROM c JOIN s USING (p)
      WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.user_id = c.user_id AND d.p = s.q)
      QUALIFY row_number() OVER (PARTITION BY user_id, q ORDER BY score DESC, c.p) = 1)
SELECT user_id, q AS product_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, q) AS rank, score, because_of
FROM f QUALIFY rank <= 10
"""
