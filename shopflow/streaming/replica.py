"""Current copy of the shop database's tables, rebuilt from its change feed.

Each database table has a keyed table of its own that holds the newest value of every
column of every row, together with the row's last insert or deletion. Which change is
newer is told by the feed's sequence, so changes may arrive in any order and more than once.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.changes import ROW_ENTRY, image_value
from shopflow.operators.relational import latest_by_key
from shopflow.plans.changes import SHOP_DB
from shopflow.session import job_dir
from shopflow.sinks.keyed import read_rows, upsert_rows
from shopflow.sinks.upsert import read_batches, write_batch
from shopflow.streaming.runner import run_each_batch
from shopflow.tables import read_table, read_table_stream

KEY = ["id", "column_name"]
VERSION = ["change_seq", "row_index", "place"]
CELLS = "id STRING, column_name STRING, value STRING, change_seq BIGINT, row_index INT, place INT"
# The snapshot is older than any change.
SNAPSHOT_SEQ = -1


def replica_cells(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Values that the changes of a database set: ``table_name`` and the columns of ``CELLS``.

    Inserts and deletions also give a row without a column name that says which it was.
    Deletions set no values. Images without an id are left out.
    """
    entries = changes.where((F.col("entry_type") == ROW_ENTRY) & (F.col("db_name") == db) & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    images = entries.select("table_name", "event_type", "change_seq", F.posexplode("rows").alias("row_index", "image"))
    images = images.withColumn("id", image_value("image", "id")).where("id IS NOT NULL")
    none = F.lit(None).cast("string")
    mark = F.when(F.col("event_type") != "UPDATE", F.array(F.struct(none.alias("name"), F.col("event_type").alias("value"))))
    values = F.when(F.col("event_type") != "DELETE", F.filter("image", lambda e: e["name"].isNotNull()))
    empty = F.array().cast("array<struct<name:string,value:string>>")
    cells = images.select("table_name", "id", "change_seq", "row_index",
                          F.posexplode(F.concat(F.coalesce(mark, empty), F.coalesce(values, empty))).alias("place", "cell"))
    return cells.select("table_name", "id", F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"), *VERSION)


def snapshot_cells(rows: DataFrame) -> DataFrame:
    """A database table's snapshot as cells, all values as text (times to the second)."""
    def text(field):
        name = F.col(field.name)
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss") if field.dataType.typeName().startswith("timestamp") else name.cast("string")

    columns = F.array(*[F.struct(F.lit(f.name).alias("name"), text(f).alias("value")) for f in rows.schema])
    cells = rows.select(F.col("id").cast("string").alias("id"), F.explode(columns).alias("cell")).where("id IS NOT NULL")
    return cells.select("id", F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"),
                        F.lit(SNAPSHOT_SEQ).cast("bigint").alias("change_seq"), F.lit(0).alias("row_index"), F.lit(0).alias("place"))


def stream_replica(changes: DataFrame, run: str):
    """Apply what is new in a change feed to the tables under ``run``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = latest_by_key(replica_cells(batch), ["table_name", *KEY], VERSION).persist()
        names = cells.select("table_name").distinct()
        write_batch(names, f"{run}/names", batch_id)
        # A database has few tables.
        for (name,) in names.collect():
            upsert_rows(cells.where(F.col("table_name") == name).drop("table_name"), table_folder(run, name), batch_id, KEY, VERSION)
        cells.unpersist()
    return run_each_batch(changes, handle, f"{run}/checkpoint")


def table_folder(run: str, name: str) -> str:
    return f"{run}/tables/{quote(name, safe='')}"


def read_replica_table(spark: SparkSession, run: str, name: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Rows of one table as they stand now, one row per column: ``id, column_name, value``.

    ``snapshot`` holds the table's rows from before all changes.
    """
    cells = read_rows(spark, table_folder(run, name), CELLS, KEY, VERSION)
    if snapshot is not None:
        cells = latest_by_key(cells.unionByName(snapshot_cells(snapshot)), KEY, VERSION)
    change = F.struct("change_seq", "row_index")
    marks = cells.where("column_name IS NULL").select("id", F.col("value").alias("mark"), change.alias("since"))
    # Values from before a row's last insert or deletion are gone with the old row.
    alive = F.col("mark").isNull() | ((F.col("mark") == "INSERT") & (change >= F.col("since")))
    return cells.where("column_name IS NOT NULL").join(marks, "id", "left").where(alive).select("id", "column_name", "value")


def read_replica(spark: SparkSession, run: str, snapshots: dict[str, DataFrame]) -> DataFrame:
    """All tables of the replica: ``table_name, id, column_name, value``."""
    names = {r[0] for r in read_batches(spark, f"{run}/names", "table_name STRING").select("table_name").distinct().collect()}
    tables = [read_replica_table(spark, run, name, snapshots.get(name)).select(F.lit(name).alias("table_name"), "id", "column_name", "value")
              for name in sorted(names | set(snapshots))]
    return reduce(DataFrame.union, tables)


def shop_replica_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_dir(spark, "shop_replica")
    stream_replica(read_table_stream(spark, data_dir, "row_changes"), run)
    return read_replica(spark, run, {"user_info": read_table(spark, data_dir, "user_accounts")})


SHOP_REPLICA_SQL = """
WITH x AS (SELECT table_name, event_type AS kind, change_seq, unnest(rows) AS image, unnest(range(0, len(rows))) AS row_index
           FROM (SELECT DISTINCT ON (change_seq) * FROM row_changes WHERE entry_type = 'ROWDATA' AND db_name = 'mall'
                 AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))),
i AS (SELECT *, (list_filter(image, lambda e: e.name = 'id')[-1]).value AS id FROM x),
m AS (SELECT table_name, id, max((change_seq, row_index)) AS since, arg_max(kind, (change_seq, row_index)) AS kind
      FROM i WHERE kind <> 'UPDATE' AND id IS NOT NULL GROUP BY table_name, id),
u AS (SELECT CAST(id AS VARCHAR) AS id, unnest([
        {n: 'id', v: CAST(id AS VARCHAR)}, {n: 'login_name', v: login_name}, {n: 'nick_name', v: nick_name}, {n: 'name', v: name},
        {n: 'phone_num', v: phone_num}, {n: 'email', v: email}, {n: 'user_level', v: user_level}, {n: 'birthday', v: CAST(birthday AS VARCHAR)},
        {n: 'gender', v: gender}, {n: 'create_time', v: strftime(create_time, '%Y-%m-%d %H:%M:%S')},
        {n: 'operate_time', v: strftime(operate_time, '%Y-%m-%d %H:%M:%S')}]) AS c FROM user_accounts),
c AS (SELECT table_name, id, unnest(image).name AS column_name, unnest(image).value AS value, change_seq, row_index,
             unnest(range(0, len(image))) AS place FROM i WHERE kind <> 'DELETE' AND id IS NOT NULL
      UNION ALL SELECT 'user_info', id, c.n, c.v, -1, 0, 0 FROM u)
SELECT table_name, id, column_name, value FROM c LEFT JOIN m USING (table_name, id)
WHERE m.kind IS NULL OR (m.kind = 'INSERT' AND (change_seq, row_index) >= since)
QUALIFY row_number() OVER (PARTITION BY table_name, id, column_name ORDER BY change_seq DESC, row_index DESC, place DESC) = 1
"""
