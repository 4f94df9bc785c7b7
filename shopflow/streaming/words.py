"""Streaming jobs over the search-box line stream.

Event time is the line's receive time. Windowed counts are made for each
micro-batch on its own and summed over all batches when read, so they need no
growing state and no watermark that would drop late lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.text import phrase, sliding_rows, windowed_word_counts, word_count, words, windows_from_panes
from shopflow.session import job_dir
from shopflow.sinks.upsert import latest_rows, read_batches, summed_rows, write_batch
from shopflow.streaming.runner import run_each_batch, run_to_files
from shopflow.tables import read_table_stream


def _upsert_into(path: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return handle


def stream_windowed_counts(lines: DataFrame, table: str, checkpoint: str, size: str, slide: str | None = None):
    """Count each micro-batch's words by window and store the counts under its
    batch id. However late a line arrives, it counts."""
    return transform_batches(lines, lambda batch: windowed_word_counts(batch, size, slide), table, checkpoint)


def read_windowed_counts(spark: SparkSession, table: str) -> DataFrame:
    return summed_rows(read_batches(spark, table, "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT"),
                       ["window_start", "window_end", "word"], "count")


def _windowed_job(spark: SparkSession, data_dir: str, name: str, size: str, slide: str | None) -> DataFrame:
    run = job_dir(spark, name)
    stream_windowed_counts(read_table_stream(spark, data_dir, "search_lines"), f"{run}/table",
                           f"{run}/checkpoint", size, slide)
    return read_windowed_counts(spark, f"{run}/table")


def word_counts_tumbling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 3-second window of the search-line stream."""
    return _windowed_job(spark, data_dir, "word_counts_tumbling", "3 seconds", None)


def word_counts_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 12-second window sliding by 6 seconds."""
    return _windowed_job(spark, data_dir, "word_counts_sliding", "12 seconds", "6 seconds")


# -- incremental sliding totals from panes ---------------------------------

def stream_pane_totals(lines: DataFrame, table: str, checkpoint: str, pane: str):
    """Store each micro-batch's count for every (pane, word) -- not a copy of
    every line -- under its batch id."""
    def pane_counts(batch: DataFrame) -> DataFrame:
        return (words(batch, "recv_ts").groupBy(F.window("recv_ts", pane).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
                .select(F.col("w.start").alias("pane_start"), "word", "count"))
    return transform_batches(lines, pane_counts, table, checkpoint)


def word_counts_sliding_incremental_job(spark: SparkSession, data_dir: str,
                                        size_s: int = 12, slide_s: int = 6) -> DataFrame:
    """Sliding word counts maintained from pane totals: a window's total is
    the sum of its panes, positive totals only."""
    run = job_dir(spark, "word_counts_sliding_incremental")
    stream_pane_totals(read_table_stream(spark, data_dir, "search_lines"), f"{run}/table",
                       f"{run}/checkpoint", f"{slide_s} seconds")
    panes = summed_rows(read_batches(spark, f"{run}/table", "pane_start TIMESTAMP, word STRING, count BIGINT"), ["pane_start", "word"], "count")
    return windows_from_panes(panes, size_s, slide_s)


# -- stateless expansion and per-batch transformation -----------------------

def sliding_window_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line once per 12-second window (sliding by 6 s) holding it,
    appended to files exactly once."""
    run = job_dir(spark, "sliding_window_rows")
    rows = sliding_rows(read_table_stream(spark, data_dir, "search_lines"), "12 seconds", "6 seconds")
    run_to_files(rows, f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{run}/table")


def transform_batches(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], table: str,
                      checkpoint: str, available_now: bool = True):
    """Apply any batch transformation to each micro-batch and store each
    batch's result under its batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.transform(transform), table, batch_id)
    return run_each_batch(stream, handle, checkpoint, available_now=available_now)


def stream_batch_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-micro-batch word counts of the search-line stream: each batch is
    transformed on its own, results are labelled with the batch id."""
    run = job_dir(spark, "stream_batch_transform")
    transform_batches(read_table_stream(spark, data_dir, "search_lines"), word_count,
                      f"{run}/table", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/table", "word STRING, count BIGINT").select(F.col("batch_id").cast("bigint"), "word", F.col("count").cast("bigint"))


# -- never-expiring running totals -------------------------------------------

def stream_running_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Running count per word over the whole stream, emitted every batch for
    the words that changed. The state holds one count per distinct word."""
    totals = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return run_each_batch(totals, _upsert_into(table), checkpoint, output_mode="update",
                          available_now=available_now)


def read_running_totals(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(read_batches(spark, table, "word STRING, count BIGINT"), ["word"]).select("word", F.col("count").cast("bigint"))


def running_word_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_dir(spark, "running_word_totals")
    stream_running_totals(read_table_stream(spark, data_dir, "search_lines"), f"{run}/table", f"{run}/checkpoint")
    return read_running_totals(spark, f"{run}/table")


# -- whole phrases -------------------------------------------------------------

def stream_phrases(lines: DataFrame, table: str, checkpoint: str):
    """Count each micro-batch's search phrases (column ``value``), whatever their
    case and spacing. A later run with the same checkpoint counts only new files."""
    return transform_batches(lines, lambda batch: batch.groupBy(phrase(F.col("value")).alias("phrase")).agg(F.count(F.lit(1)).alias("searches"))
                             .where("phrase != ''"), table, checkpoint)


def popular_phrases(spark: SparkSession, table: str) -> DataFrame:
    return summed_rows(read_batches(spark, table, "phrase STRING, searches BIGINT"), ["phrase"], "searches")
