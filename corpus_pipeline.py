"""From raw documents to training tokens.

Each stage takes all documents that the one before it kept. Between stages the
documents are written as Parquet, so a stage can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe import token_digests
from shopflow.llm.decontamination import find_items
from shopflow.llm.graph import written
from shopflow.llm.line_dedup import drop_common_lines
from shopflow.llm.overlap_join import similar_groups
from shopflow.llm.quality_rules import judge_quality
from shopflow.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, with_row=True).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    cleaned = drop_common_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are compared by a number of their own, so that rows with the same id or
    without one are told apart. One without an id stays only if no row of its group
    has any.
    """
    numbered = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")
    groups = similar_groups(numbered.select("number", "doc.text"), id_col="number", size=5, percent=80)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "number")
    first = (groups.select(F.col("doc_id").alias("number"), "component_id").join(numbered.select("number", order.alias("order")), "number")
             .groupBy("component_id").agg(F.min("order").alias("first")))
    return numbered.join(first.select("first.number"), "number", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = docs.select(F.xxhash64("text").alias("version"), "text")
    leaks = find_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col="version").select(F.col("doc_id").alias("version")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["version"], "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
