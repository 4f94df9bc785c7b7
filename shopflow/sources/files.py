"""File readers: JSON lines, delimited text and SQL straight over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              generic: bool = False) -> DataFrame:
    """JSON-lines files; the schema is inferred when none is given.
    ``generic`` uses the format-agnostic loader (same result)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format("json").load(path) if generic else reader.json(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   schema: T.StructType | str = "name string, level bigint") -> DataFrame:
    """Text lines split at the first ``sep`` into two typed columns.

    The first field is kept as written; the second has surrounding spaces
    removed and is cast to the second column's type (null when it does not
    parse). There is no header and no quoting. Columns are then bound to
    ``schema`` by name, widening types where needed.
    """
    target = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    first, second = target.fieldNames()
    lines = spark.read.text(path)
    pos = F.instr("value", sep)
    left = F.when(pos > 0, F.substring_index("value", sep, 1)).otherwise(F.col("value"))
    right = F.when(pos > 0, F.trim(F.col("value").substr(pos + len(sep), F.length("value"))))
    parsed = lines.select(left.alias(first),
                          right.try_cast(target[second].dataType).alias(second))
    return conform(parsed, target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name to ``schema`` (reordering, widening types)."""
    return df.to(schema)


def query_path(spark: SparkSession, fmt: str, path: str, statement: str) -> DataFrame:
    """Run SQL over files without registering a table: ``{files}`` in the
    statement stands for ``fmt.`path```."""
    return spark.sql(statement.replace("{files}", f"{fmt}.`{path}`"))


def read_text_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files arriving in a folder, one ``value`` row per line.
    (For a quick socket feed, ``spark.readStream.format("socket")`` gives the
    same shape but cannot replay after a failure.)"""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder)


def read_file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Datasets dropped into a folder as a stream; each trigger takes what
    is waiting (or ``files_per_trigger`` files at a time)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def query_tables(spark: SparkSession, statement: str, views: dict[str, DataFrame] | None = None,
                 database: str | None = None) -> DataFrame:
    """Run SQL over catalog tables and temporary views: ``views`` are
    registered under their names first (so statements can chain them), and
    ``database`` becomes the current database when given."""
    if database:
        spark.catalog.setCurrentDatabase(database)
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
