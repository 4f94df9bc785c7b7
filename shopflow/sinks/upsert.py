"""Keyed upsert tables written one micro-batch at a time.

Every micro-batch overwrites its own ``batch_id=N`` folder (with dynamic
partition overwrite), so a replayed batch rewrites the same files and
changes nothing. Readers resolve each key to its winning row with a
latest-per-key (or first-per-key) reduction over all batches. Plain Parquet
files are used because no table format with ``MERGE`` is assumed; where the
catalog supports ``MERGE INTO``, the same batches can be merged instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.relational import first_per_key, latest_by_key

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``path`` (idempotent per batch id)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                 text_columns: Sequence[str] = ()) -> DataFrame:
    """All batches written so far (an empty frame of ``schema`` when none).

    Partition folder values are typed by Spark's discovery (a date-like
    ``log_date=2026-03-02`` would come back as a DATE); ``text_columns``
    names partition columns that must stay text, and the folder is then read
    with an explicit schema.
    """
    try:
        batches = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        fields = [f for f in schema.fields if f.name != BATCH] + [T.StructField(BATCH, T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    if not text_columns:
        return batches
    fixed = T.StructType([T.StructField(f.name, T.StringType(), True) if f.name in text_columns else f
                          for f in batches.schema.fields])
    return spark.read.schema(fixed).parquet(path)


def latest_rows(batches: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The winning row per key: the largest ``order`` tuple, later batches
    winning ties. The batch id is dropped."""
    return latest_by_key(batches, keys, [*order, BATCH]).drop(BATCH)


def first_rows(batches: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row per key with the smallest ``order`` tuple over all batches."""
    return first_per_key(batches, keys, [*order, BATCH]).drop(BATCH)


def summed_rows(batches: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each key's total of ``value``, where every batch holds its own part of it."""
    return batches.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def latest_documents(batches: DataFrame, id_col: str) -> DataFrame:
    """Documents written batch by batch: a document with an id replaces the
    earlier one with that id (the later batch wins); documents without an id
    are all kept."""
    with_id = latest_rows(batches.where(F.col(id_col).isNotNull()), [id_col])
    return with_id.unionByName(batches.where(F.col(id_col).isNull()).drop(BATCH))


def compact_sums(spark: SparkSession, table: str, target: str, keys: Sequence[str], value: str) -> int:
    """As :func:`compact`, for a table whose batches are summed: totals are added."""
    batches = read_batches(spark, table)
    last = batches.agg(F.max(BATCH)).first()[0]
    write_batch(summed_rows(batches, keys, value), target, int(last))
    return int(last)


def compact(spark: SparkSession, table: str, target: str, keys: Sequence[str], order: Sequence[str] = (),
            first: bool = False) -> int:
    """Rewrite an upsert table as one batch holding only each key's winning
    row (the latest, or the first with ``first``), in a new folder.

    The rows are written under the largest batch id seen, so batches written
    later (with higher ids) still win over them. A stopped streaming job can
    be restarted with its old checkpoint and ``target`` as its table; the old
    folder is left untouched. Returns the batch id used.
    """
    batches = read_batches(spark, table)
    last = batches.agg(F.max(BATCH)).first()[0]
    winners = first_rows(batches, keys, order) if first else latest_rows(batches, keys, order)
    write_batch(winners, target, int(last))
    return int(last)
