"""Product search: full-text relevance over product names, with a stock
status filter, plus paging, totals and category facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.search import build_index, hit_metrics, page_hits, rank_hits, search_index, terms_facet
from shopflow.session import run_dir
from shopflow.tables import read_table

QUERY = "red 篮球"
OWN_STOCK = "0"


def product_hits(products: DataFrame, index: str, query: str = QUERY, status: str = OWN_STOCK) -> DataFrame:
    """Products with the given ``product_status`` whose name shares a token with the
    query, with BM25 scores over all named products, from a stored index of the names."""
    hits = search_index(products.sparkSession, index, query).withColumnRenamed("id", "product_id")
    return products.where(F.get_json_object("extend_info", "$.product_status") == status).join(hits, "product_id")


def indexed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the product names, and search them."""
    products, index = read_table(spark, data_dir, "products"), run_dir(spark, "product_index")
    build_index(products, "product_id", "product_name", index)
    return product_hits(products, index)


def product_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_hits(indexed_hits(spark, data_dir), "product_id")
    return ranked.select("product_id", "product_name", "score", F.col("rank").cast("int"))


def product_search_page_job(spark: SparkSession, data_dir: str, offset: int = 10, size: int = 10) -> DataFrame:
    return page_hits(indexed_hits(spark, data_dir), "product_id", offset, size).select("position", "product_id", "score")


def product_search_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_metrics(indexed_hits(spark, data_dir), "category_id").select(F.col("hits").cast("bigint"), "min_category_id")


def product_search_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms_facet(indexed_hits(spark, data_dir), "category_id").select("category_id", F.col("hits").cast("bigint"))


_HITS_SQL = r"""
t AS (SELECT product_id, product_name, category_id, extend_info,
             regexp_extract_all(lower(product_name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+') AS toks
      FROM products WHERE product_name IS NOT NULL),
s AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM t),
q AS (SELECT unnest(['red', '篮', '球']) AS term),
df AS (SELECT term, count(*) FILTER (WHERE list_contains(toks, term)) AS df FROM q, t GROUP BY term),
sc AS (SELECT t.product_id, t.product_name, t.category_id,
              sum(ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * tf * 2.2
                  / (tf + 1.2 * (0.25 + 0.75 * len(toks) / s.avgdl))) AS score
       FROM (SELECT t.*, q.term, len(list_filter(toks, lambda x: x = q.term)) AS tf FROM t, q) t
       JOIN df USING (term), s
       WHERE tf > 0 AND json_extract_string(extend_info, '$.product_status') = '0'
       GROUP BY ALL)"""

PRODUCT_SEARCH_SQL = f"""WITH {_HITS_SQL}
SELECT product_id, product_name, score,
       CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS rank FROM sc"""

PRODUCT_SEARCH_PAGE_SQL = f"""WITH {_HITS_SQL}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS position,
                      product_id, score FROM sc) WHERE position BETWEEN 11 AND 20"""

PRODUCT_SEARCH_STATS_SQL = f"""WITH {_HITS_SQL}
SELECT count(*) AS hits, min(category_id) AS min_category_id FROM sc"""

PRODUCT_SEARCH_FACETS_SQL = f"""WITH {_HITS_SQL}
SELECT category_id, count(*) AS hits FROM sc GROUP BY category_id ORDER BY hits DESC, category_id LIMIT 10"""
