"""Jobs over the wide-column user profile store and its edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from shopflow.operators.cells import (
    CELL_COLUMNS,

    apply_edits,
    filtered_scan,
    point_reads,
    range_scan,
)
from shopflow.session import run_dir
from shopflow.tables import read_table


def cells_apply_edits(spark: SparkSession, cells: DataFrame, edits: DataFrame, out_path: str) -> DataFrame:
    """Apply the edit log to the store, write the edited store as a table
    at ``out_path`` (readable by the other cell reads) and return it."""
    apply_edits(cells, edits).select(*CELL_COLUMNS).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def cells_apply_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells_apply_edits(spark, read_table(spark, data_dir, "profile_cells"),
                             read_table(spark, data_dir, "cell_edits"), run_dir(spark, "profile_cells_edited"))


CELLS_APPLY_EDITS_SQL = """
WITH v AS (
  SELECT row_key, family, qualifier, cell_ts, value, -1 AS seq FROM profile_cells
  UNION ALL
  SELECT row_key, family, qualifier, edit_ts, value, edit_seq FROM cell_edits WHERE op = 'put'),
d AS (SELECT row_key, family, qualifier, max(edit_seq) AS del FROM cell_edits WHERE op = 'delete' GROUP BY ALL),
alive AS (SELECT v.* FROM v LEFT JOIN d USING (row_key, family, qualifier) WHERE d.del IS NULL OR v.seq > d.del)
SELECT row_key, family, qualifier, cell_ts, value FROM alive
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC, seq DESC) = 1
"""


def cells_point_reads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_reads(read_table(spark, data_dir, "profile_cells"), read_table(spark, data_dir, "cell_edits"))


_NEWEST_SQL = """SELECT row_key, family, qualifier, cell_ts, value FROM profile_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC) = 1"""

CELLS_POINT_READS_SQL = f"""
WITH n AS ({_NEWEST_SQL})
SELECT * FROM n WHERE (row_key, family, qualifier) IN (SELECT (row_key, family, qualifier) FROM cell_edits)
"""

RANGE_START, RANGE_STOP = "1001", "1003"


def cells_range_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_scan(read_table(spark, data_dir, "profile_cells"), RANGE_START, RANGE_STOP)


CELLS_RANGE_SCAN_SQL = f"""
WITH n AS ({_NEWEST_SQL})
SELECT * FROM n WHERE row_key >= '{RANGE_START}' AND row_key < '{RANGE_STOP}'
"""

KEY_PART, SEX = "2", "female"


def cells_filtered_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_scan(read_table(spark, data_dir, "profile_cells"), KEY_PART, "info", "sex", SEX)


CELLS_FILTERED_SCAN_SQL = f"""
WITH n AS ({_NEWEST_SQL})
SELECT * FROM n WHERE contains(lower(row_key), '{KEY_PART}') AND row_key IN (
  SELECT row_key FROM n WHERE family = 'info' AND qualifier = 'sex' AND value = '{SEX}')
"""



def cell_table_admin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotent administration of a cell table: create the namespace and
    table twice, load the newest profile cells, check existence, drop twice
    and check again. Returns one row per step with the table's existence
    and row count after the step."""
    from pyspark.sql import functions as F

    from shopflow.operators.cells import create_cell_table, create_namespace, drop_table, newest_versions, table_exists
    run = run_dir(spark, "cell_admin")
    namespace = "profiles_" + run.rsplit("-", 1)[-1]
    log = []

    def note(step: str) -> None:
        exists = table_exists(spark, namespace, "cells")
        rows = spark.table(f"{namespace}.cells").count() if exists else None
        log.append((step, exists, rows))

    create_namespace(spark, namespace, f"{run}/db")
    create_namespace(spark, namespace, f"{run}/db")
    create_cell_table(spark, namespace, "cells", ["info", "stats"], f"{run}/cells")
    note("create")
    create_cell_table(spark, namespace, "cells", ["info", "stats"], f"{run}/cells")
    note("create again")
    newest = newest_versions(read_table(spark, data_dir, "profile_cells"))
    newest.select("row_key", "qualifier", "cell_ts", "value", "family").write.insertInto(f"{namespace}.cells")
    note("load")
    drop_table(spark, namespace, "cells")
    note("drop")
    drop_table(spark, namespace, "cells")
    note("drop again")
    return spark.createDataFrame(log, "step string, table_exists boolean, rows bigint").withColumn(
        "table", F.lit(f"{namespace}.cells"))
