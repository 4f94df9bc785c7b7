"""Starting streaming queries and waiting for them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", available_now: bool = True,
                   processing_time: str | None = None):
    """Hand each micro-batch to ``handle(batch_df, batch_id)``.

    With ``available_now`` the query processes everything available at start
    (in as many batches as the source's rate limits give) and stops; without
    it the query keeps running on ``processing_time`` and is returned. Progress
    and state live in ``checkpoint``; a restarted query resumes after the last
    committed batch, and a batch that was started but not committed is
    replayed with the same id.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "5 seconds").start()


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), available_now: bool = True):
    """Append a stream to files; the file sink's log makes it exactly-once."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def run_to_console(stream: DataFrame, checkpoint: str | None = None, rows: int = 20, output_mode: str = "append"):
    """Print each micro-batch (for inspection while developing a job)."""
    writer = stream.writeStream.format("console").option("numRows", rows).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
