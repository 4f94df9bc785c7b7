"""Jobs over the database change feed: topic routing, order facts and the
user dimension, plus what is derived from them.

Each feed entry may be replayed with the same ``change_seq``; every reduction
here keeps one row per key by the largest ``(change_seq, row_index)``, on
which replayed copies collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import mask_phone, split_date, split_hour
from shopflow.operators.changes import image_columns, image_json, image_value, is_decimal_text, row_images
from shopflow.operators.relational import latest_by_key
from shopflow.tables import read_table

SHOP_DB = "mall"

# Columns of an order image, in record order.
ORDER_FIELDS = ("id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
                "trade_body")
ORDER_COLUMNS = [*ORDER_FIELDS, "create_date", "create_hour"]
# Columns of an order-line image used downstream.
LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num",
               "create_time", "source_type")
# Columns of a user image, in record order.
USER_FIELDS = ("id", "login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img",
               "user_level", "birthday", "gender", "create_time", "operate_time")

# Routing rules: (table, accepted event types, topic). Other changes,
# deletes included, are not forwarded.
ROUTES = (
    ("order_info", ("INSERT",), "order_info"),
    ("order_detail", ("INSERT",), "order_detail"),
    ("user_info", ("INSERT", "UPDATE"), "user_info"),
)


# -- routing ---------------------------------------------------------------

def route_changes(changes: DataFrame, db: str = SHOP_DB, routes=ROUTES) -> DataFrame:
    """One message per changed row of a routed entry: ``topic, change_seq,
    row_index, msg_key, value`` where ``value`` is the row image as JSON and
    ``msg_key`` its id. Replayed entries are forwarded once."""
    topic = F.lit(None).cast("string")
    accepted = F.lit(False)
    for table, types, name in reversed(routes):
        rule = (F.col("table_name") == table) & F.col("event_type").isin(*types)
        topic = F.when(rule, F.lit(name)).otherwise(topic)
        accepted = accepted | rule
    entries = (changes.where((F.col("entry_type") == "ROWDATA") & (F.col("db_name") == db) & accepted)
               .dropDuplicates(["change_seq"]))
    return (entries.select(topic.alias("topic"), "change_seq", F.posexplode("rows").alias("row_index", "image"))
            .select("topic", "change_seq", F.col("row_index").cast("int"),
                    image_value("image", "id").alias("msg_key"), image_json("image").alias("value")))


def change_router_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed, publish the messages to per-topic folders (keyed,
    in change order per key) and return what was published."""
    from shopflow.session import run_dir
    from shopflow.sinks.topics import publish_to_folder
    routed = route_changes(read_table(spark, data_dir, "row_changes"))
    path = run_dir(spark, "topics")
    publish_to_folder(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def _images_sql(table: str, types: str) -> str:
    return f"""SELECT change_seq, any_value(change_ts) AS change_ts, any_value(rows) AS rows FROM row_changes
      WHERE entry_type = 'ROWDATA' AND db_name = 'mall' AND table_name = '{table}' AND event_type IN ({types})
      GROUP BY change_seq"""


def _val(name: str) -> str:
    return f"(list_filter(image, lambda e: e.name = '{name}')[-1]).value"


CHANGE_ROUTER_SQL = f"""
WITH e AS (SELECT DISTINCT ON (change_seq) * FROM row_changes
           WHERE entry_type = 'ROWDATA' AND db_name = 'mall'
             AND ((table_name IN ('order_info', 'order_detail') AND event_type = 'INSERT')
               OR (table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')))),
x AS (SELECT table_name AS topic, change_seq, unnest(rows) AS image,
             unnest(range(0, len(rows))) AS row_index FROM e)
SELECT topic, change_seq, CAST(row_index AS INTEGER) AS row_index, {_val('id')} AS msg_key,
       CAST(json_object_from_image AS VARCHAR) AS value
FROM (SELECT *, to_json(map_from_entries(list_transform(image, lambda e: struct_pack(k := e.name, v := e.value))))
      AS json_object_from_image FROM x)
"""


# -- order facts -----------------------------------------------------------

def order_images(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Order insert images: ``change_seq, change_ts, row_index`` and one
    string column per order field."""
    return image_columns(row_images(changes, db, "order_info", ["INSERT"]), ORDER_FIELDS,
                         keep=["change_seq", "change_ts", "row_index"])


def finish_orders(rows: DataFrame, with_timing: bool = False) -> DataFrame:
    """Order rows (one string column per order field) to fact columns:
    ``total_amount`` is the decimal text as DOUBLE (null when not a number),
    ``create_date`` and ``create_hour`` are cut from ``create_time`` text and
    ``consignee_tel`` is masked. A row-wise projection, usable on streams."""
    facts = rows.select(
        *[F.col(c) for c in ORDER_FIELDS if c not in ("consignee_tel", "total_amount")],
        mask_phone("consignee_tel").alias("consignee_tel"),
        F.when(is_decimal_text(F.col("total_amount")), F.col("total_amount").cast("double")).alias("total_amount"),
        split_date("create_time").alias("create_date"),
        split_hour("create_time").alias("create_hour"),
        *[c for c in ("change_seq", "change_ts", "row_index") if c in rows.columns],
        F.col("total_amount").alias("amount_text"))
    cols = list(ORDER_COLUMNS)
    if with_timing:
        cols += [c for c in ("change_seq", "change_ts", "row_index") if c in rows.columns] + ["amount_text"]
    return facts.select(*cols)


def order_facts(changes: DataFrame, with_timing: bool = False) -> DataFrame:
    """The order fact table, one row per order id.

    The latest insert of an id wins (largest change_seq, then the last row
    of that entry); see :func:`finish_orders` for the derived columns. With
    ``with_timing`` the result also carries the kept insert's ``change_seq``,
    ``change_ts`` and ``row_index``.
    """
    latest = latest_by_key(order_images(changes), ["id"], ["change_seq", "row_index"])
    return finish_orders(latest, with_timing)


def order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_facts(read_table(spark, data_dir, "row_changes"))


# Common table expressions giving the order facts as ``o`` (one row per
# order id, with ``change_seq``, ``change_ts`` and ``amount_text``), shared by
# the SQL statements of the order-based jobs.
ORDERS_CTE_SQL = f"""
oi AS ({_images_sql('order_info', "'INSERT'")}),
ox AS (SELECT change_seq, change_ts, unnest(rows) AS image, unnest(range(0, len(rows))) AS row_index FROM oi),
ol AS (SELECT change_seq, change_ts, row_index, {", ".join(f"{_val(c)} AS {c}" for c in ORDER_FIELDS)} FROM ox
       QUALIFY row_number() OVER (PARTITION BY {_val('id')} ORDER BY change_seq DESC, row_index DESC) = 1),
o AS (SELECT * REPLACE (
        CASE WHEN consignee_tel IS NULL THEN NULL ELSE '*******' || substr(consignee_tel, 8) END AS consignee_tel,
        CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
             THEN CAST(total_amount AS DOUBLE) END AS total_amount),
        total_amount AS amount_text,
        split_part(create_time, ' ', 1) AS create_date,
        CASE WHEN create_time IS NULL THEN NULL WHEN strpos(create_time, ' ') = 0 THEN ''
             ELSE split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) END AS create_hour
      FROM ol)"""

ORDER_FACTS_SQL = f"WITH {ORDERS_CTE_SQL} SELECT {', '.join(ORDER_COLUMNS)} FROM o"


def gmv_totals(facts: DataFrame) -> DataFrame:
    """Gross merchandise value and order count per creation day (hour null)
    and per creation hour. Amounts are summed exactly as decimals parsed
    from their text; a group without amounts has a null total."""
    from shopflow.operators.aggregates import totals_by_grain
    amount = F.when(is_decimal_text(F.col("amount_text")), F.col("amount_text").try_cast("decimal(18,2)"))
    out = totals_by_grain(facts, "create_date", "create_hour",
                          [F.count(F.lit(1)).alias("orders"), F.sum(amount).alias("gmv")])
    return out.select("create_date", "create_hour", F.col("orders").cast("bigint"),
                      F.col("gmv").cast("decimal(18,2)"))


def gmv_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The winning insert of each order is chosen among these columns only.
    used = order_images(read_table(spark, data_dir, "row_changes")).select("id", "change_seq", "row_index", "create_time", "total_amount")
    orders = latest_by_key(used, ["id"], ["change_seq", "row_index"])
    return gmv_totals(orders.select(split_date("create_time").alias("create_date"), split_hour("create_time").alias("create_hour"),
                                    F.col("total_amount").alias("amount_text")))


GMV_TOTALS_SQL = f"""
WITH {ORDERS_CTE_SQL},
a AS (SELECT create_date, create_hour,
        CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
             THEN CAST(amount_text AS DECIMAL(18,2)) END AS amt FROM o)
SELECT create_date, NULL AS create_hour, count(*) AS orders, CAST(sum(amt) AS DECIMAL(18,2)) AS gmv
FROM a GROUP BY create_date
UNION ALL
SELECT create_date, create_hour, count(*), CAST(sum(amt) AS DECIMAL(18,2)) FROM a
WHERE create_hour IS NOT NULL GROUP BY create_date, create_hour
"""



# -- order status and regional revenue ---------------------------------------------

def order_status_current(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Current status of every order from its inserts and updates.

    Updates may carry only some columns, so the status is the latest
    *non-null* ``order_status`` (largest change_seq, then row); ``updates``
    counts distinct update entries and ``deleted`` tells whether a delete
    was seen. One hash-partitioned aggregation per order id.
    """
    images = row_images(changes, db, "order_info", ["INSERT", "UPDATE", "DELETE"]).select(
        "change_seq", "change_ts", "event_type", "row_index",
        image_value("image", "id").alias("order_id"), image_value("image", "order_status").alias("status"))
    has_status = F.col("status").isNotNull() & (F.col("event_type") != "DELETE")
    latest = F.max_by(F.when(has_status, F.struct("status", "change_ts")),
                      F.when(has_status, F.struct("change_seq", "row_index")))
    return images.groupBy("order_id").agg(
        latest.alias("_s"),
        F.count_distinct(F.when(F.col("event_type") == "UPDATE", F.col("change_seq"))).alias("updates"),
        F.max(F.col("event_type") == "DELETE").alias("deleted")
    ).select("order_id", F.col("_s.status").alias("order_status"), F.col("_s.change_ts").alias("status_ts"),
             F.col("updates").cast("bigint"), "deleted")


def order_status_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_current(read_table(spark, data_dir, "row_changes"))


ORDER_STATUS_CURRENT_SQL = f"""
WITH e AS (SELECT DISTINCT ON (change_seq) * FROM row_changes
           WHERE entry_type = 'ROWDATA' AND db_name = 'mall' AND table_name = 'order_info'
             AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
x AS (SELECT change_seq, change_ts, event_type, unnest(rows) AS image, unnest(range(0, len(rows))) AS row_index FROM e),
v AS (SELECT change_seq, change_ts, event_type, row_index, {_val('id')} AS order_id, {_val('order_status')} AS status FROM x)
SELECT order_id,
       arg_max(status, (change_seq, row_index)) FILTER (WHERE status IS NOT NULL AND event_type <> 'DELETE') AS order_status,
       arg_max(change_ts, (change_seq, row_index)) FILTER (WHERE status IS NOT NULL AND event_type <> 'DELETE') AS status_ts,
       count(DISTINCT change_seq) FILTER (WHERE event_type = 'UPDATE') AS updates,
       bool_or(event_type = 'DELETE') AS deleted
FROM v GROUP BY order_id
"""


def province_gmv_daily(facts: DataFrame) -> DataFrame:
    """Orders and exact gross merchandise value per province and creation
    day, from the order facts (amounts summed as decimals from their text)."""
    amount = F.when(is_decimal_text(F.col("amount_text")), F.col("amount_text").try_cast("decimal(18,2)"))
    return facts.groupBy("province_id", "create_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(amount).cast("decimal(18,2)").alias("gmv"))


def province_gmv_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_gmv_daily(order_facts(read_table(spark, data_dir, "row_changes"), with_timing=True))


PROVINCE_GMV_DAILY_SQL = f"""
WITH {ORDERS_CTE_SQL}
SELECT province_id, create_date, count(*) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN CAST(amount_text AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS gmv
FROM o GROUP BY province_id, create_date
"""
