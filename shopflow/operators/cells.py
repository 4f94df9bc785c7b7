"""A wide-column store as a long table of cell versions.

A cell is ``(row_key, family, qualifier)``; each version carries
``cell_ts`` and ``value``. Reads see the newest version. Keys are text and
compare in UTF-8 byte order, which is Spark's default string ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
# Spark looks single keys up in Bloom filters; beyond this many it only pushes their range.
MOST_PUSHED_KEYS = 10
CELL_COLUMNS = [*CELL_KEY, "cell_ts", "value"]


def newest_versions(cells: DataFrame, tie: str | None = None) -> DataFrame:
    """One row per cell: the version with the largest ``cell_ts`` (then the
    largest ``tie`` column, when given)."""
    order = [F.col("cell_ts")] + ([F.col(tie)] if tie else [])
    newest = cells.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("cell_ts", "value"), F.struct(*order)).alias("_v"))
    return newest.select(*CELL_KEY, "_v.cell_ts", "_v.value")


def apply_edits(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ordered puts and deletes to a cell store; return the newest
    visible version of every remaining cell.

    A put adds a version ``cell_ts = edit_ts``; a delete removes every
    version of that cell present at that point (earlier versions and earlier
    puts), leaving the row's other cells. Everything is keyed by cell, so it
    is one shuffle on the cell key: a version survives when no delete of its
    cell comes after it in apply order (stored versions come before every
    edit). Of the survivors the largest ``cell_ts`` wins, a later put winning
    a tie.
    """
    stored = cells.select(*CELL_COLUMNS, F.lit(-1).cast("bigint").alias("_seq"))
    puts = edits.where(F.col("op") == "put").select(
        *CELL_KEY, F.col("edit_ts").alias("cell_ts"), "value", F.col("edit_seq").alias("_seq"))
    last_delete = (edits.where(F.col("op") == "delete").groupBy(*CELL_KEY)
                   .agg(F.max("edit_seq").alias("_deleted_at")))
    versions = stored.unionByName(puts).join(last_delete, CELL_KEY, "left")
    alive = versions.where(F.col("_deleted_at").isNull() | (F.col("_seq") > F.col("_deleted_at")))
    return newest_versions(alive, tie="_seq")


def write_cells(cells: DataFrame, path: str, row_group_bytes: int = 32 << 20) -> None:
    """Store cells for reads by row key: sorted, so that a range of keys lies in few row
    groups, and with Bloom filters that tell which row groups can't hold a key."""
    (cells.repartitionByRange("row_key").sortWithinPartitions(*CELL_KEY)
     .write.option("parquet.bloom.filter.enabled#row_key", "true").option("parquet.block.size", row_group_bytes).parquet(path))


def point_reads(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest version of each requested cell that exists (semi join of the
    store with the distinct request keys, then newest-per-cell). The row keys of
    a small request are also pushed down to the scan, which then skips files and
    row groups without them."""
    wanted = requests.select(*CELL_KEY).distinct()
    keys = [r[0] for r in wanted.select("row_key").distinct().limit(MOST_PUSHED_KEYS + 1).collect()]
    if len(keys) <= MOST_PUSHED_KEYS:
        cells = cells.where(F.col("row_key").isin(keys))
    return newest_versions(cells.join(wanted, CELL_KEY, "left_semi"))


def range_scan(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Newest version of every cell of rows with ``start <= row_key < stop``,
    ordered by key. The range is a plain predicate, pushed to the scan, so
    Parquet row groups outside the range are skipped by their statistics."""
    in_range = cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    return newest_versions(in_range).orderBy(*CELL_KEY)


def filtered_scan(cells: DataFrame, key_part: str, family: str, qualifier: str,
                  equals: str) -> DataFrame:
    """All cells (newest versions) of rows whose key contains ``key_part``
    (ignoring case) and whose newest ``family:qualifier`` value equals
    ``equals`` exactly; rows without that column are left out."""
    newest = newest_versions(cells.where(F.lower("row_key").contains(key_part.lower())))
    matching = newest.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                            & (F.col("value") == equals)).select("row_key")
    return newest.join(matching, "row_key", "left_semi")


def cells_from_rows(rows: DataFrame, key: str, family: str, columns, version: str) -> DataFrame:
    """Wide rows to cells: one cell per non-null column value."""
    wide = rows.select(F.col(key).cast("string").alias("row_key"), F.col(version).alias("cell_ts"),
                       *[F.col(c).cast("string").alias(c) for c in columns])
    long = wide.unpivot(["row_key", "cell_ts"], list(columns), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "cell_ts", "value")




# -- table administration ---------------------------------------------------------

CELL_TABLE_SCHEMA = "row_key STRING, qualifier STRING, cell_ts BIGINT, value STRING, family STRING"


def create_namespace(spark, namespace: str, location: str | None = None) -> None:
    """Create a namespace (database) if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def create_cell_table(spark, namespace: str, table: str, families, location: str | None = None) -> None:
    """Create a cell table if it does not exist. Cells are stored in one
    folder per column family; at least one family is required and the
    family list is kept as a table property."""
    families = list(families)
    if not families:
        raise ValueError("a cell table needs at least one column family")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({CELL_TABLE_SCHEMA}) USING parquet "
              f"PARTITIONED BY (family){where} TBLPROPERTIES ('families' = '{','.join(families)}')")


def table_exists(spark, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def drop_table(spark, namespace: str, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
