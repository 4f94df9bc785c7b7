"""Streams over files: per-batch sums of a watched folder and the
replayable line source's copy job."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sinks.upsert import read_batches, write_batch
from shopflow.sources.lines import LineSource
from shopflow.streaming.runner import run_each_batch, run_to_files


def stream_batch_sums(spark: SparkSession, folder: str, schema: T.StructType, key: str, amount: str,
                      table: str, checkpoint: str, files_per_trigger: int = 1):
    """Sum each arriving file (one file per trigger) as its own batch: one
    row per key of the batch with the exact decimal sum rounded to two
    places. An empty batch writes nothing."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(folder))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(key).agg(
            F.round(F.sum(F.col(amount).try_cast("decimal(18,2)")), 2).cast("decimal(18,2)").alias("amount_sum"))
        write_batch(sums, table, batch_id)
    return run_each_batch(stream, handle, checkpoint)


def read_batch_sums(spark: SparkSession, table: str, key: str) -> DataFrame:
    return read_batches(spark, table, f"{key} STRING, amount_sum DECIMAL(18,2)").select(key, "amount_sum")


def stream_lines(spark: SparkSession, folder: str, table: str, checkpoint: str, partitions: int = 4):
    """Copy everything the replayable line source has served so far into a
    Parquet table, exactly once (the file sink's log skips replays)."""
    # Ship the source classes with the query, so executors need not have
    # this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[LineSource.__module__])
    spark.dataSource.register(LineSource)
    lines = (spark.readStream.format(LineSource.name()).option("path", folder)
             .option("partitions", str(partitions)).load())
    return run_to_files(lines, table, checkpoint)
