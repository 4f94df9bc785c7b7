"""Batch jobs over the search-box line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.sql import register_sql_functions
from shopflow.operators.text import word_count, windowed_word_counts
from shopflow.tables import read_table


def search_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "search_lines")).select(
        "word", F.col("count").cast("bigint"))


_TOKENS_SQL = """t AS (SELECT recv_ts, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM search_lines
                 WHERE line IS NOT NULL AND rtrim(line, ' ') <> '')"""

SEARCH_WORD_COUNT_SQL = f"WITH {_TOKENS_SQL} SELECT word, count(*) AS count FROM t GROUP BY word"


def text_length(lines: DataFrame) -> DataFrame:
    """``line_id`` and the code-point length of ``line`` through the
    SQL-registered ``string_length`` function (0 for null)."""
    spark = lines.sparkSession
    register_sql_functions(spark, ["string_length"])
    return spark.sql("SELECT line_id, string_length(line) AS length FROM {lines}", lines=lines)


def text_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_length(read_table(spark, data_dir, "search_lines"))


TEXT_LENGTH_SQL = "SELECT line_id, CAST(coalesce(length(line), 0) AS INTEGER) AS length FROM search_lines"


def _bucket_sql(seconds: int, shift: int | str = 0) -> str:
    return (f"to_timestamp((CAST(floor(epoch_us(recv_ts) / {seconds * 1_000_000}) AS BIGINT) - {shift})"
            f" * {seconds})")


def windowed_counts_sql(size: int, slide: int) -> str:
    """Windowed token counts in portable SQL (test oracle)."""
    per = size // slide
    return f"""WITH {_TOKENS_SQL},
w AS (SELECT {_bucket_sql(slide, 'k')} AS window_start, word FROM t, range(0, {per}) r(k))
SELECT window_start, window_start + INTERVAL {size} SECOND AS window_end, word, count(*) AS count
FROM w GROUP BY ALL"""


WORD_COUNTS_TUMBLING_SQL = windowed_counts_sql(3, 3)
WORD_COUNTS_SLIDING_SQL = windowed_counts_sql(12, 6)
SLIDING_WINDOW_ROWS_SQL = f"""
SELECT {_bucket_sql(6, 'k')} AS window_start, {_bucket_sql(6, 'k')} + INTERVAL 12 SECOND AS window_end, line_id, line
FROM search_lines, range(0, 2) r(k)"""


def word_counts_batch(spark: SparkSession, data_dir: str, size: str, slide: str | None = None) -> DataFrame:
    return windowed_word_counts(read_table(spark, data_dir, "search_lines"), size, slide)
