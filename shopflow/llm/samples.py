"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outside_fold(id_col: str, folds: int, held_out: int) -> Column:
    """True for rows that a model may learn from."""
    return fold(id_col, folds) != held_out


def fold(id_col: str, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def sample_rows(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose ids hash lowest."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(size)


def sample_each(rows: DataFrame, group_col: str, key_cols: list[str], size: int) -> DataFrame:
    """About ``size`` rows of each group, or all of a group that has no more.

    Rows are taken by a hash of their keys, so no task has to rank a whole group.
    """
    shares = rows.groupBy(group_col).agg((F.lit(size) / F.count("*")).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / F.lit(float(1 << 53))
    return rows.join(F.broadcast(shares), group_col).where(place < F.col("share")).select(rows.columns)
