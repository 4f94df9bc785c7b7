"""Removal of lines that many documents share, such as banners and licence notes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.graph import written
from shopflow.llm.words import line_hashes, slices
from shopflow.tables import read_table


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, rows = line_hashes(batch.column("text"))
        lines = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.record_batch([batch.column("doc_id"), batch.column("version"), lines], ["doc_id", "version", "lines"])


def _without(lines: Column, dropped: Column) -> Column:
    """Lines at other positions than the sorted ``dropped``: the runs between them."""
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.transform(F.arrays_zip(F.slice(bounds, 1, F.size(bounds) - 1).alias("a"), F.slice(bounds, 2, F.size(bounds)).alias("b")),
                       lambda x: F.slice(lines, x["a"] + 2, x["b"] - x["a"] - 1))
    return F.flatten(runs)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10) -> DataFrame:
    """Drop every line that at least ``min_docs`` documents contain.

    Lines are compared without white space around them and with A-Z as a-z;
    lines of white space only always stay. Each text's lines are hashed and
    exploded, distinct documents are counted for each hash, and the other lines
    are put together again in their order.

    Returns all columns of ``docs``, ``text_col`` without the dropped lines (null
    becomes empty), then ``n_lines`` (before) and ``n_dropped``; columns that
    ``docs`` has under these names are replaced. Rows with one id count as one
    document. An empty table gives an empty result.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                      F.xxhash64(text_col).alias("version"))
    id_type = row.schema["doc_id"].dataType.simpleString()
    hashed = written(row.select("doc_id", "version", "text").mapInArrow(
        _hash_lines, f"doc_id {id_type}, version long, lines array<long>"), "line_hashes")
    # Written, so that Spark knows its size: a small table is broadcast, and beside a
    # large one the rows of a very common line can be split over tasks.
    common = written(hashed.select("doc_id", F.explode(F.array_distinct("lines")).alias("line")).where("line != 0").distinct()
                     .groupBy("line").count().where(F.col("count") >= min_docs).select("line"), "common_lines")
    dropped = (hashed.select("doc_id", "version", F.posexplode("lines").alias("at", "line"))
               .join(common, "line", "left_semi")
               .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
               .withColumnsRenamed({"doc_id": "drop_id", "version": "drop_version"}))
    joined = (row.join(dropped, F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.col("version") == F.col("drop_version")), "left")
              .select("row", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"), "dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(_without(F.col("lines"), F.col("dropped")))
    new = {text_col: F.array_join(kept, "\n"), "n_lines": F.size("lines").cast("long"),
           "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    return joined.select(*[new.pop(c).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns],
                         *[new[c].alias(c) for c in ("n_lines", "n_dropped") if c not in docs.columns])


def common_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of what is left."""
    return (drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
