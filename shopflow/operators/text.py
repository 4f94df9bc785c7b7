"""Search-box text: tokens split on single spaces, word counts, and
event-time windows over lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line: trailing U+0020 spaces removed, then split at every
    U+0020. Empty pieces between adjacent spaces and before a leading space
    are tokens; a null line, or one left empty, gives no token. Tabs and other
    spaces stay inside tokens."""
    trimmed = F.rtrim(line)
    return (F.when(line.isNull() | (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def words(lines: DataFrame, *keep: str, line: str = "line") -> DataFrame:
    """One row per token occurrence."""
    return lines.select(*keep, F.explode(space_tokens(F.col(line))).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences per distinct token (partially aggregated per task, so a
    very common word does not overload one reducer)."""
    return words(lines, line=line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_counts(lines: DataFrame, size: str, slide: str | None = None,
                         time_col: str = "recv_ts") -> DataFrame:
    """Token counts per event-time window (tumbling, or sliding by ``slide``),
    epoch-aligned and half-open. Works on batch and streaming inputs."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    counted = words(lines, time_col).groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", "count")


def sliding_rows(lines: DataFrame, size: str, slide: str, time_col: str = "recv_ts",
                 keep: tuple[str, ...] = ("line_id", "line")) -> DataFrame:
    """Each row once per sliding window holding it (a stateless expansion)."""
    w = F.window(time_col, size, slide)
    return lines.select(w.start.alias("window_start"), w.end.alias("window_end"), *keep)


def windows_from_panes(panes: DataFrame, size_s: int, slide_s: int, keys: tuple[str, ...] = ("word",),
                       value: str = "count") -> DataFrame:
    """Sliding-window totals assembled from per-pane totals.

    ``panes`` holds one total per (pane_start, keys) for panes of ``slide_s``
    seconds. Each pane belongs to ``size_s / slide_s`` windows; the window
    total is the sum of its panes (what enters is added, what leaves is not
    part of the next window), and only positive totals are kept.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    per_window = size_s // slide_s
    spread = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1)))).withColumn(
        "window_start", F.col("pane_start") - F.make_dt_interval(secs=F.col("_k") * slide_s))
    totals = spread.groupBy("window_start", *keys).agg(F.sum(value).alias(value))
    return totals.where(F.col(value) > 0).select(
        "window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(size_s))).alias("window_end"),
        *keys, F.col(value).cast("bigint"))


def phrase(line: Column) -> Column:
    """A line as a search phrase: in lower case, with one space for each run of
    white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(line), r"(?U)\s+", " "))
