"""Products clicked in each session, kept current while visits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans.journeys import hot_products, session_clicks
from shopflow.session import job_dir
from shopflow.sinks.upsert import read_batches, summed_rows
from shopflow.streaming.words import transform_batches
from shopflow.tables import read_table_stream


def stream_session_clicks(visits: DataFrame, table: str, checkpoint: str):
    """Store each micro-batch's clicks per session, hour and product; a late
    click simply adds to its hour when the table is read."""
    return transform_batches(visits, session_clicks, table, checkpoint)


def read_hot_products(spark: SparkSession, table: str) -> DataFrame:
    clicks = read_batches(spark, table, "session_id STRING, action_hour STRING, product_id BIGINT, clicks BIGINT")
    return hot_products(summed_rows(clicks, ["session_id", "action_hour", "product_id"], "clicks"))


def hot_products_by_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_dir(spark, "hot_products_by_session")
    stream_session_clicks(read_table_stream(spark, data_dir, "visit_actions"), f"{run}/table", f"{run}/checkpoint")
    return read_hot_products(spark, f"{run}/table")
