"""Upsert tables whose reading cost follows the number of keys.

Rows are dealt to buckets by a hash of their key. Every micro-batch adds its rows to
the changes of their buckets; now and then the buckets that changed are merged into
one row per key. Readers take each bucket's last merge and only the changes after it.

    changes/bucket=B/batch_id=N    rows of batch N
    merged/upto=N/bucket=B         one row per key, from all batches up to N
    merges/batch_id=N              the buckets of a finished merge

A merge counts once its row in ``merges`` is written, so readers never see half of
one, and a batch that is replayed writes the same folders again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.relational import first_per_key, latest_by_key
from shopflow.sinks.upsert import BATCH, read_batches, write_batch

BUCKETS = 16
MERGE_EVERY = 20
MERGES = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("upto", T.LongType())])


def _merged_upto(spark: SparkSession, path: str) -> dict[int, int]:
    """The last batch in each bucket's newest merge."""
    merges = read_batches(spark, f"{path}/merges", MERGES)
    return {r["bucket"]: r["upto"] for r in merges.groupBy("bucket").agg(F.max("upto").alias("upto")).collect()}


def _parts(spark: SparkSession, path: str, schema: T.StructType, upto: dict[int, int]) -> tuple[DataFrame, DataFrame]:
    """Merged rows, and the changes after them. Both filters only use folder names."""
    typed = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    changes = read_batches(spark, f"{path}/changes", typed)
    merged = read_batches(spark, f"{path}/merged", T.StructType([*typed.fields, T.StructField("upto", T.LongType())]))
    old, current = F.lit(False), F.lit(False)
    for last in set(upto.values()):
        inside = F.col("bucket").isin([b for b, n in upto.items() if n == last])
        old = old | (inside & (F.col(BATCH) <= last))
        current = current | (inside & (F.col("upto") == last))
    columns = [*schema.names, "bucket", BATCH]
    return merged.where(current).withColumn(BATCH, F.col("upto")).select(columns), changes.where(~old).select(columns)


def _winners(rows: DataFrame, keys: Sequence[str], order: Sequence[str], first: bool) -> DataFrame:
    return (first_per_key if first else latest_by_key)(rows, keys, [*order, BATCH])


def upsert_rows(df: DataFrame, path: str, batch_id: int, keys: Sequence[str], order: Sequence[str], first: bool = False,
                buckets: int = BUCKETS, merge_every: int = MERGE_EVERY) -> None:
    """Add one micro-batch: per key the row with the largest ``order`` stays (with
    ``first`` the smallest), later batches winning ties.

    Every ``merge_every`` batches the buckets changed since are merged. ``buckets`` must
    stay the same for the life of a table.
    """
    spark, schema = df.sparkSession, df.schema
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    write_batch(df.withColumn("bucket", bucket).hint("rebalance", "bucket"), f"{path}/changes", batch_id, ["bucket"])
    upto = _merged_upto(spark, path)
    if not batch_id or batch_id % merge_every or batch_id in upto.values():
        return
    merged, changes = _parts(spark, path, schema, upto)
    changed = [r[0] for r in changes.select("bucket").distinct().collect()]
    if not changed:
        return
    rows = merged.where(F.col("bucket").isin(changed)).unionByName(changes)
    (_winners(rows, keys, order, first).drop(BATCH).withColumn("upto", F.lit(batch_id).cast("long")).hint("rebalance", "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto", "bucket").parquet(f"{path}/merged"))
    write_batch(spark.createDataFrame([(b, batch_id) for b in changed], MERGES).coalesce(1), f"{path}/merges", batch_id)


def read_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str], order: Sequence[str], first: bool = False) -> DataFrame:
    """The row of every key, with the columns of ``schema``; empty if nothing was written yet."""
    schema = T.StructType.fromDDL(schema)
    merged, changes = _parts(spark, path, schema, _merged_upto(spark, path))
    return _winners(merged.unionByName(changes), keys, order, first).select(schema.names)
