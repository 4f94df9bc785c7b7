"""Jobs over the site visit log: the regional top-product report, product
list expansion, archiving and SQL run straight over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.aggregates import share_remark
from shopflow.operators.relational import top_n_per_group
from shopflow.sinks.files import write_files
from shopflow.tables import read_table

# Sentinel of click_product_id meaning "this action is not a click".
NOT_A_CLICK = -1


def area_top_products(visits: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3) -> DataFrame:
    """The ``n`` most-clicked product names per area with city shares.

    A click is a visit row whose ``click_product_id`` is not -1; a row that
    occurs several times in the log counts as often. Clicks are joined to the
    city and product dimensions (inner), counted per (area, product_name), and
    annotated with ``city_remark``, the two largest cities' shares of the
    clicks plus a remainder. ``rank`` is SQL ``rank()`` within the area by
    click count, so ties can return more than ``n`` rows.

    Plan: the click filter and the three needed columns reach the Parquet
    scan; both dimensions are left to the optimizer (broadcast below the size
    threshold, otherwise a shuffle join that adaptive execution splits for hot
    products). City
    counts per group are pre-aggregated before they are combined.
    """
    clicks = visits.where(F.col("click_product_id") != NOT_A_CLICK)
    joined = (clicks.select("click_product_id", "city_id")
              .join(cities.select("city_id", "city_name", "area"), "city_id")
              .join(products.select(F.col("product_id").alias("click_product_id"), "product_name"),
                    "click_product_id"))
    grouped = share_remark(joined, ["area", "product_name"], "city_name",
                           total_name="click_count", remark_name="city_remark")
    ranked = top_n_per_group(grouped, ["area"], F.col("click_count").desc(), n)
    return ranked.select("area", "product_name", F.col("click_count").cast("bigint"),
                         "city_remark", F.col("rank").cast("int"))


def area_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_top_products(read_table(spark, data_dir, "visit_actions"),
                             read_table(spark, data_dir, "cities"),
                             read_table(spark, data_dir, "products"))


# The report in portable SQL, used as a test oracle.
AREA_TOP_PRODUCTS_SQL = """
WITH clicks AS (
  SELECT * FROM visit_actions WHERE click_product_id <> -1
), joined AS (
  SELECT c.area, p.product_name, c.city_name
  FROM clicks v JOIN cities c ON v.city_id = c.city_id
  JOIN products p ON v.click_product_id = p.product_id
), per_city AS (
  SELECT area, product_name, city_name, count(*) AS n FROM joined GROUP BY ALL
), ranked_city AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS rn,
         sum(n) OVER (PARTITION BY area, product_name) AS total,
         count(*) OVER (PARTITION BY area, product_name) AS cities
  FROM per_city
), remark AS (
  SELECT area, product_name, any_value(total) AS click_count,
         string_agg(city_name || ' ' || CAST((n * 100) // total AS VARCHAR) || '%', ',' ORDER BY rn)
           FILTER (WHERE rn <= 2)
         || CASE WHEN any_value(cities) > 2
                 THEN ',其他 ' || CAST(100 - sum((n * 100) // total) FILTER (WHERE rn <= 2) AS VARCHAR) || '%'
                 ELSE '' END AS city_remark
  FROM ranked_city GROUP BY area, product_name
)
SELECT area, product_name, CAST(click_count AS BIGINT) AS click_count, city_remark,
       CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
FROM remark
QUALIFY rank <= 3
"""


def explode_order_products(visits: DataFrame) -> DataFrame:
    """One row per element of each visit's comma-separated ordered-product
    list: ``session_id, action_time, product_id``. Null lists give nothing;
    repeated rows and repeated elements are all kept; an element that is not
    an integer gives a null id rather than failing the job."""
    return visits.select(
        "session_id", "action_time",
        F.explode(F.split(F.col("order_product_ids"), ",")).alias("product")
    ).select("session_id", "action_time", F.col("product").try_cast("bigint").alias("product_id"))


def explode_order_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_order_products(read_table(spark, data_dir, "visit_actions"))


EXPLODE_ORDER_PRODUCTS_SQL = """
SELECT session_id, action_time, CAST(unnest(string_split(order_product_ids, ',')) AS BIGINT) AS product_id
FROM visit_actions WHERE order_product_ids IS NOT NULL
"""


def archive_visits(visits: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the visit log as Parquet, one subfolder per ``action_date``, and
    return the archive read back (same rows, types and column order)."""
    write_files(visits, path, mode=mode, partition_by=["action_date"])
    spark = visits.sparkSession
    # Reading with the original schema keeps action_date a string (partition
    # discovery would otherwise infer a date type from the folder names).
    return spark.read.schema(visits.schema).parquet(path).select(*visits.columns)


def count_by_city_in_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Actions per ``city_id``, by SQL run directly over a folder of files
    (no table is registered first)."""
    return spark.sql(
        f"SELECT city_id, count(*) AS actions FROM {fmt}.`{folder}` GROUP BY city_id")


VISIT_ROWS_SQL = "SELECT * FROM visit_actions"

ACTIONS_PER_CITY_SQL = "SELECT city_id, count(*) AS actions FROM visit_actions GROUP BY city_id"


def visit_archive_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the visit log partitioned by load date and read it back."""
    from shopflow.session import run_dir
    visits = read_table(spark, data_dir, "visit_actions")
    return archive_visits(visits, run_dir(spark, "visit_archive"))
