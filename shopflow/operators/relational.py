"""Keyed reductions, ranking, paging and ordering.

All operators are compositions of built-in DataFrame operations. Per-key
reductions use ``max_by``/``min_by`` over a struct so that Spark plans them as
hash aggregates with a map-side partial step: a key that holds a large share
of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import shared_dir


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  agg) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    picked = agg(F.struct(*[F.col(c) for c in others]),
                 F.struct(*_cols(order))).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the row with the largest ``order`` tuple.

    Rows wholly replace earlier ones; fields are never merged one by one.
    Exact copies of a row collapse onto the same result, so inputs with
    redelivered records need no separate deduplication.
    """
    return _pick_per_key(df, keys, order, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the row with the smallest ``order`` tuple."""
    return _pick_per_key(df, keys, order, F.min_by)


def rank_within(df: DataFrame, keys: Sequence[str], order: Column, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` per group: ties share a rank and leave gaps."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Column, n: int = 3,
                    name: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``n`` (ties may give more).

    The rank filter is planned as a ``WindowGroupLimit``, which trims every
    group to its top rows inside each task before the shuffle.
    """
    return rank_within(df, keys, order, name).where(F.col(name) <= n)


def page(df: DataFrame, order: Sequence[Column], offset: int = 0, size: int = 10) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of a total order.

    Planned as a top-k (``TakeOrderedAndProject`` with an offset): each task
    keeps only its best ``offset + size`` rows, so the cost does not grow with
    the table beyond one scan.
    """
    return df.orderBy(*order).offset(offset).limit(size)

def tasks_for(df: DataFrame, rows: int = 1_000_000) -> int:
    """Tasks to deal a table to so that each gets about ``rows`` rows, at least the session's number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` with no gaps, without a single-task sort.

    Rows are range-partitioned and sorted on ``order``; each task numbers its
    own rows; the per-partition row counts (one small row per partition) give
    every partition its starting offset. ``order`` must be a total order for
    the numbering to be deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated ids hold the partition above bit 33 and the row's place in it below.
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
                .withColumn("_part", F.shiftright("_id", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("_part").count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.col("_id") - F.shiftleft("_part", 33)
    return (numbered.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + place + 1)
            .drop("_part", "_id", "_start"))


def exclude_seen(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``seen`` (anti join)."""
    return df.join(seen.select(*keys), list(keys), "left_anti")


def exists_in(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with at least one matching key in ``other``; each row of
    ``df`` appears once however many matches (semi join)."""
    return df.join(other.select(*keys), list(keys), "left_semi")


def filter_project(df: DataFrame, predicate: Column | str | None, columns: Sequence[str | Column]) -> DataFrame:
    """Row predicate then column selection; both reach the scan when the
    source supports pushdown."""
    out = df.where(predicate) if predicate is not None else df
    return out.select(*columns)


def explode_array(df: DataFrame, column: str, keep: Sequence[str] = (), name: str = "col") -> DataFrame:
    """One row per element; a null or empty array gives no row."""
    return df.select(*keep, F.explode(column).alias(name))


def explode_map(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One ``(key, value)`` row per entry; a null or empty map gives no row."""
    return df.select(*keep, F.explode(column).alias("key", "value"))
