"""Streaming jobs over the database change feed.

The feed is read as a stream and published as topic messages (one JSON message
per changed row, keyed by the row id); the consumers below read those messages
as streams of their own. Keyed tables are upserts where the latest change
sequence wins. Orders and lines are paired in whatever order they arrive: they are
kept in folders by the day of their commit, and a batch only joins the hours it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.changes import image_columns, row_images
from shopflow.operators.relational import latest_by_key
from shopflow.plans.changes import (
    LINE_FIELDS,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    SHOP_DB,
    USER_FIELDS,
    finish_orders,
    order_images,
    route_changes,
)
from shopflow.plans.sales import number
from shopflow.plans.users import SALE_AS_OF, interval_join, sale_details
from shopflow.session import job_dir
from shopflow.sinks.keyed import read_rows, upsert_rows
from shopflow.sinks.upsert import BATCH, latest_rows, read_batches, write_batch
from shopflow.streaming.runner import run_each_batch
from shopflow.tables import read_table, read_table_stream

# What tells two changes of one row apart; the larger is the later one.
VERSION = ["change_seq", "row_index"]
MESSAGE_SCHEMA = "change_seq BIGINT, row_index INT, msg_key STRING, value STRING, topic STRING, batch_id BIGINT"


def names_of(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def messages_to_rows(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Topic messages (JSON text per changed row) to one string column per
    field, keeping ``change_seq`` and ``row_index`` for ordering."""
    parsed = messages.withColumn("_m", F.from_json("value", "map<string,string>"))
    return parsed.select("change_seq", "row_index",
                         *[F.try_element_at("_m", F.lit(f)).alias(f) for f in fields])


def publish_changes(changes: DataFrame, topics: str, checkpoint: str, available_now: bool = True):
    """Publish the routed messages of a feed under ``topics``, a folder per topic.
    A run with an old checkpoint publishes only what is new."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(route_changes(batch), topics, batch_id, partition_by=["topic"])
    return run_each_batch(changes, handle, checkpoint, available_now=available_now)


def topic_stream(spark: SparkSession, topics: str, topic: str) -> DataFrame:
    """Messages of one published topic, as a stream."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(topics).where(F.col("topic") == topic)


def stream_keyed_topic(messages: DataFrame, fields: Sequence[str], table: str, checkpoint: str,
                       available_now: bool = True):
    """Consume one topic into a table keyed by ``id`` where the latest change
    sequence wins, so a message that is delivered again changes nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(latest_by_key(messages_to_rows(batch, fields), ["id"], VERSION), table, batch_id, ["id"], VERSION)
    return run_each_batch(messages, handle, checkpoint, available_now=available_now)


def read_keyed(spark: SparkSession, table: str, fields: Sequence[str]) -> DataFrame:
    schema = ", ".join(["change_seq BIGINT, row_index INT", *[f"{f} STRING" for f in fields]])
    return read_rows(spark, table, schema, ["id"], VERSION)


def consume_topic(spark: SparkSession, data_dir: str, run: str, topic: str, fields: Sequence[str]) -> DataFrame:
    """Publish the change feed, consume one of its topics and return the keyed table."""
    publish_changes(read_table_stream(spark, data_dir, "row_changes"), f"{run}/topics", f"{run}/topics_checkpoint")
    stream_keyed_topic(topic_stream(spark, f"{run}/topics", topic), fields, f"{run}/{topic}", f"{run}/{topic}_checkpoint")
    return read_keyed(spark, f"{run}/{topic}", fields)


def order_facts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = consume_topic(spark, data_dir, job_dir(spark, "order_facts"), "order_info", ORDER_FIELDS)
    return finish_orders(rows).select(*ORDER_COLUMNS)


def user_dimension_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consume_topic(spark, data_dir, job_dir(spark, "user_dimension"), "user_info", USER_FIELDS).select(*USER_FIELDS)


def sku_totals(lines: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per product. A line without a readable
    price or number of units counts as a line only."""
    units = F.when(F.col("sku_num").rlike(r"^[0-9]+\z"), F.col("sku_num").try_cast("decimal(15,0)"))
    price = number("order_price")
    return lines.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(price.isNotNull(), units)).cast("bigint").alias("units"),
        F.sum(units * price).cast("decimal(18,2)").alias("revenue"))


def sku_sales_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product, kept from the stream of order-line messages."""
    return sku_totals(consume_topic(spark, data_dir, job_dir(spark, "sku_sales_totals"), "order_detail", LINE_FIELDS))


# -- order / line pairing -------------------------------------------------------

PAIR_ORDER = ["line_seq", "line_index", "change_seq", "row_index"]


def _inserts(changes: DataFrame) -> dict[str, DataFrame]:
    """Order and line inserts of some changes, each with the hour of its commit."""
    lines = image_columns(row_images(changes, SHOP_DB, "order_detail", ["INSERT"]), LINE_FIELDS, keep=["change_seq", "change_ts", "row_index"])
    lines = lines.withColumnsRenamed({"change_seq": "line_seq", "row_index": "line_index", "change_ts": "line_ts"})
    rows = {"orders": finish_orders(order_images(changes), with_timing=True).withColumn("hour", F.expr("unix_seconds(change_ts) div 3600")),
            "lines": lines.withColumn("hour", F.expr("unix_seconds(line_ts) div 3600"))}
    return {name: inserts.withColumn("day", F.expr("hour div 24")) for name, inserts in rows.items()}


def pair_batch(batch: DataFrame, batch_id: int, state: str, within_seconds: int = 100) -> DataFrame:
    """Pairs of an order and a line of which a micro-batch brings one or both.

    The batch's inserts are stored under ``state`` by day. Only the hours around
    them are read back, by folder and by the files' statistics, so the work doesn't grow
    with the table's age, and a late insert finds its partner however old it is.
    """
    spark, stored, hours = batch.sparkSession, {}, set()
    for name, rows in _inserts(batch).items():
        write_batch(rows.hint("rebalance", "day"), f"{state}/{name}", batch_id, ["day"])
        stored[name] = read_batches(spark, f"{state}/{name}", rows.schema).where(F.col(BATCH) <= batch_id)
        # Commit times are the database's own, so a batch touches few hours.
        hours |= {r["hour"] + near for r in stored[name].where(F.col(BATCH) == batch_id).select("hour").distinct().collect() for near in (-1, 0, 1)}
    near = F.col("day").isin({hour // 24 for hour in hours}) & F.col("hour").isin(hours)
    orders, lines = (stored[name].where(near).drop("hour", "day") for name in ("orders", "lines"))
    pairs = interval_join(orders.withColumnRenamed(BATCH, "order_batch"), lines.withColumnRenamed(BATCH, "line_batch"), within_seconds)
    return pairs.where((F.col("order_batch") == batch_id) | (F.col("line_batch") == batch_id)).drop("order_batch", "line_batch")


def current_pairs(pairs: DataFrame, changes: DataFrame, order_id: str) -> DataFrame:
    """The pairs whose order and line are the latest insert of their id.

    ``changes`` holds the latest version of each order and line: ``kind, id, seq, index``.
    """
    for kind, key, version in (("order", order_id, ("change_seq", "row_index")), ("line", "order_detail_id", ("line_seq", "line_index"))):
        latest = changes.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("seq").alias(version[0]), F.col("index").alias(version[1]))
        pairs = pairs.join(latest, [key, *version], "left_semi")
    return pairs


VERSIONS = "kind STRING, id STRING, seq BIGINT, index INT"


def stream_pairs(changes: DataFrame, run: str, handle: Callable[[DataFrame, int], None]):
    """Pair a feed's order and line inserts; ``handle`` gets each batch's new pairs.

    The latest version of every order and line is kept beside them, for
    :func:`current_pairs`: an id that is inserted again takes its pairs along.
    """
    def pair(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("table_name").isin("order_info", "order_detail")).persist()
        handle(pair_batch(batch, batch_id, f"{run}/inserts"), batch_id)
        inserts = _inserts(batch)
        versions = (inserts["orders"].select(F.lit("order").alias("kind"), "id", F.col("change_seq").alias("seq"), F.col("row_index").alias("index"))
                    .union(inserts["lines"].select(F.lit("line"), "id", "line_seq", "line_index")))
        upsert_rows(latest_by_key(versions, ["kind", "id"], ["seq", "index"]), f"{run}/versions", batch_id, ["kind", "id"], ["seq", "index"])
        batch.unpersist()
    return run_each_batch(changes, pair, f"{run}/checkpoint")


def read_versions(spark: SparkSession, run: str) -> DataFrame:
    return read_rows(spark, f"{run}/versions", VERSIONS, ["kind", "id"], ["seq", "index"])


PAIR_VERSIONS = "line_seq BIGINT, line_index INT, change_seq BIGINT, row_index INT"
PAIRS = f"order_detail_id STRING, order_id STRING, order_ts TIMESTAMP, line_ts TIMESTAMP, {PAIR_VERSIONS}"


def stream_order_lines(changes: DataFrame, run: str) -> DataFrame:
    """Keep the pairs of a feed's orders and lines under ``run``, and return them all."""
    def store(pairs: DataFrame, batch_id: int) -> None:
        rows = latest_by_key(pairs.withColumnRenamed("id", "order_id").select(*names_of(PAIRS)), ["order_detail_id"], PAIR_ORDER)
        upsert_rows(rows, f"{run}/pairs", batch_id, ["order_detail_id"], PAIR_ORDER)

    spark = changes.sparkSession
    stream_pairs(changes, run, store)
    pairs = current_pairs(read_rows(spark, f"{run}/pairs", PAIRS, ["order_detail_id"], PAIR_ORDER), read_versions(spark, run), "order_id")
    return pairs.select("order_detail_id", "order_id", "order_ts", "line_ts")


def order_line_interval_join_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_order_lines(read_table_stream(spark, data_dir, "row_changes"), job_dir(spark, "order_line_interval_join"))


SALE_COLUMNS = ("order_detail_id STRING, order_id STRING, order_status STRING, create_time STRING, user_id STRING, sku_id STRING, "
                "user_gender STRING, user_age INT, user_level STRING, sku_price DOUBLE, sku_name STRING, dt STRING")


def sale_details_stream_job(spark: SparkSession, data_dir: str, as_of: str = SALE_AS_OF,
                            view: str = "sale_details") -> DataFrame:
    """The sale-detail wide table as a stream: each micro-batch's new pairs of order
    and line get their buyer from the user dimension (built first from the same feed),
    falling back to the database user table, and are upserted by ``order_detail_id``
    into one folder per ``dt``.
    The resolved table is also registered as the temporary view ``view``."""
    run = job_dir(spark, "sale_details")
    consume_topic(spark, data_dir, run, "user_info", USER_FIELDS)
    accounts = read_table(spark, data_dir, "user_accounts")

    def enrich(pairs: DataFrame, batch_id: int) -> None:
        dimension = read_keyed(spark, f"{run}/user_info", USER_FIELDS).select(*USER_FIELDS)
        write_batch(sale_details(pairs, dimension, accounts, as_of, keep=PAIR_ORDER), f"{run}/table", batch_id, ["dt"])

    stream_pairs(read_table_stream(spark, data_dir, "row_changes"), run, enrich)
    table = latest_rows(read_batches(spark, f"{run}/table", f"{SALE_COLUMNS}, {PAIR_VERSIONS}", text_columns=["dt"]), ["order_detail_id"], PAIR_ORDER)
    details = current_pairs(table, read_versions(spark, run), "order_id").select(*names_of(SALE_COLUMNS))
    details.createOrReplaceTempView(view)
    return details
