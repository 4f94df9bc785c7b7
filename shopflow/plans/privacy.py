"""Erasing the data of deleted users from the shop's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.changes import image_value, row_images
from shopflow.operators.graph import written
from shopflow.operators.records import field_text_sql
from shopflow.plans.changes import SHOP_DB
from shopflow.session import run_dir
from shopflow.tables import read_table, table_path

# Tables with users' data, and where their rows name the user.
USER_OF = {
    "user_accounts": "CAST(id AS STRING)",
    "visit_actions": "CAST(user_id AS STRING)",
    "profile_cells": "row_key",
    "startup_msgs": field_text_sql("uid"),
    "startup_backfill": field_text_sql("uid"),
    "event_msgs": field_text_sql("uid"),
}


def deleted_users(changes: DataFrame) -> DataFrame:
    """Users whose last insert or deletion in the change feed is a deletion (``user_id``)."""
    images = row_images(changes, SHOP_DB, "user_info", ["INSERT", "DELETE"]).select(
        image_value("image", "id").alias("user_id"), "event_type", F.struct("change_seq", "row_index").alias("at"))
    last = images.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max_by("event_type", "at").alias("last"))
    return last.where(F.col("last") == "DELETE").select("user_id")


def erase_users(tables: dict[str, DataFrame], users: DataFrame, target: str) -> DataFrame:
    """Write tables without the rows of some users, and count what was left out.

    The copies are written to ``<target>/<table>.parquet``; all other rows are kept as they
    are and as often. The tables themselves stay, so that the copies can be checked
    before they take their place. Returns ``table_name, user_id, rows_removed``.
    """
    users = written(users, "deleted_users")
    removed = []
    for name, rows in tables.items():
        named = rows.withColumn("_user", F.expr(USER_OF[name]))
        gone = users.withColumnRenamed("user_id", "_user")
        named.join(gone, "_user", "left_anti").select(*rows.columns).write.parquet(table_path(target, name))
        removed.append(named.join(gone, "_user", "left_semi").groupBy(F.lit(name).alias("table_name"), F.col("_user").alias("user_id"))
                       .agg(F.count(F.lit(1)).alias("rows_removed")))
    return reduce(DataFrame.union, removed)


def erase_deleted_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in USER_OF}
    return erase_users(tables, deleted_users(read_table(spark, data_dir, "row_changes")), run_dir(spark, "erased"))


_UID_SQL = "CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN json_extract_string(value, '$.uid') END END"

ERASE_DELETED_USERS_SQL = f"""
WITH x AS (SELECT event_type AS kind, change_seq, unnest(rows) AS image, unnest(range(0, len(rows))) AS row_index FROM row_changes
           WHERE entry_type = 'ROWDATA' AND db_name = 'mall' AND table_name = 'user_info' AND event_type IN ('INSERT', 'DELETE')),
d AS (SELECT (list_filter(image, lambda e: e.name = 'id')[-1]).value AS user_id FROM x GROUP BY 1
      HAVING arg_max(kind, (change_seq, row_index)) = 'DELETE'),
r AS (SELECT 'user_accounts' AS table_name, CAST(id AS VARCHAR) AS user_id FROM user_accounts
      UNION ALL SELECT 'visit_actions', CAST(user_id AS VARCHAR) FROM visit_actions
      UNION ALL SELECT 'profile_cells', row_key FROM profile_cells
      UNION ALL SELECT 'startup_msgs', {_UID_SQL} FROM startup_msgs
      UNION ALL SELECT 'startup_backfill', {_UID_SQL} FROM startup_backfill
      UNION ALL SELECT 'event_msgs', {_UID_SQL} FROM event_msgs)
SELECT table_name, user_id, count(*) AS rows_removed FROM r JOIN d USING (user_id) GROUP BY table_name, user_id
"""
