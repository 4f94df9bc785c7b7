"""Full-text search over a text column: tokens, BM25 relevance, paging and
facets, all as DataFrame operations.

Tokens: every Han character on its own, and every maximal run of other
letters or digits, lower-cased; everything else separates tokens.
"""

from __future__ import annotations

import math
import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.relational import page, with_position

# Java pattern for a token (Han characters alone, other letter/digit runs).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
# Python equivalent, used only to tokenise the (short) query text.
_QUERY_TOKEN = re.compile(r"[㐀-䶿一-鿿豈-﫿\U00020000-\U0003134f]|"
                          r"(?:(?![㐀-䶿一-鿿豈-﫿\U00020000-\U0003134f])[^\W_])+")

# BM25 parameters (Robertson and Zaragoza, 2009).
K1 = 1.2
B = 0.75


def tokens(text: Column) -> Column:
    """Token array of a text column (native regular-expression extraction)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def query_tokens(query: str) -> list[str]:
    """Distinct tokens of a query string, in first-seen order."""
    seen: list[str] = []
    for tok in _QUERY_TOKEN.findall(unicodedata.normalize("NFC", query).lower()):
        if tok not in seen:
            seen.append(tok)
    return seen


def build_index(corpus: DataFrame, id_col: str, text: str, path: str) -> None:
    """Store a corpus's postings under ``path``: for each distinct token of a text its
    occurrences and the text's length, sorted by token. Texts that are null don't count;
    every id must be unique. A second small table holds the size and mean length."""
    texts = corpus.where(F.col(text).isNotNull()).select(F.col(id_col).alias("id"), tokens(F.col(text)).alias("tokens"))
    postings = (texts.select("id", F.size("tokens").alias("length"), F.explode("tokens").alias("term"))
                .groupBy("term", "id").agg(F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length")))
    (postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id")
     .write.option("parquet.bloom.filter.enabled#term", "true").parquet(f"{path}/postings"))
    texts.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("tokens")).alias("mean_length")).write.parquet(f"{path}/size")


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """``id`` and BM25 ``score`` of every text that shares a token with the query. Only
    the postings of the query's own tokens are read."""
    terms = query_tokens(query)
    postings = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(terms))
    found = {r["term"]: r["count"] for r in postings.groupBy("term").count().collect()}
    size = spark.read.parquet(f"{path}/size").first()
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("length") / F.lit(size["mean_length"] or 1.0))
    share = F.col("occurrences") * F.lit(K1 + 1) / (F.col("occurrences") + norm)
    # One column per token, so that scores are added in the query's order.
    parts = [F.max(F.when(F.col("term") == term, F.lit(math.log(1 + (size["texts"] - n + 0.5) / (n + 0.5))) * share))
             for term in terms if (n := found.get(term))]
    score = sum((F.coalesce(part, F.lit(0.0)) for part in parts), F.lit(0.0))
    return postings.groupBy("id").agg(score.alias("score"))


def rank_hits(hits: DataFrame, id_col: str, name: str = "rank") -> DataFrame:
    """Number hits by score descending, then id ascending."""
    return with_position(hits, [F.col("score").desc(), F.col(id_col).asc()], name)


def page_hits(hits: DataFrame, id_col: str, offset: int, size: int) -> DataFrame:
    """One page of the ranked hits with 1-based ``position``."""
    order = [F.col("score").desc(), F.col(id_col).asc()]
    top = page(hits, order, offset, size)
    from pyspark.sql import Window
    numbered = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))
    return numbered.orderBy("position")


def hit_metrics(hits: DataFrame, field: str) -> DataFrame:
    """Total hits and the smallest value of ``field`` over all hits."""
    return hits.agg(F.count(F.lit(1)).alias("hits"), F.min(field).alias(f"min_{field}"))


def terms_facet(hits: DataFrame, field: str, size: int = 10) -> DataFrame:
    """Hit count per value of ``field``: the ``size`` largest buckets, ties to
    the smaller value (a top-k over the pre-aggregated buckets)."""
    buckets = hits.groupBy(field).agg(F.count(F.lit(1)).alias("hits"))
    return buckets.orderBy(F.col("hits").desc(), F.col(field).asc()).limit(size)


def term_filter(df: DataFrame, field: str, value) -> DataFrame:
    """Exact, unscored keyword match."""
    return df.where(F.col(field) == F.lit(value))


def match_text(df: DataFrame, field: str, query: str) -> DataFrame:
    """Rows whose text shares at least one token with the query."""
    terms = query_tokens(query)
    return df.where(F.arrays_overlap(tokens(F.col(field)), F.array(*[F.lit(t) for t in terms])))
