"""Loading the raw input tables of a data folder.

Each table is one Parquet file or folder named ``<name>.parquet`` under a data
folder; the folder is always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table (columns are pruned and filters pushed
    down to the Parquet scan by the optimizer)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table, as a file-stream source.

    The table's schema is taken from its footers, so the stream carries an
    explicit schema. A table stored as a folder of part files is watched as
    that folder; a single-file table is watched through its parent folder,
    restricted to files of the same name.
    """
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single-file table: watch its folder for files of the same name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    # A folder of part files: watch the folder itself.
    return reader.parquet(path)
