"""Grouped summaries: shares of a total, activity summaries, grain totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import shared_dir

# Label of the remainder share in a share remark ("other").
REMAINDER_LABEL = "其他"


def share_remark(df: DataFrame, keys: Sequence[str], label: str, top: int = 2,
                 total_name: str = "total", remark_name: str = "remark",
                 remainder_label: str = REMAINDER_LABEL) -> DataFrame:
    """Per group of ``keys``: the row count and a text of the largest labels'
    integer percentages, e.g. ``A 55%,B 33%,其他 12%``.

    Each part is ``label N%`` with ``N = count * 100 div total``; the ``top``
    largest labels come first (ties by label ascending); when the group holds
    more labels, a remainder part gets ``100`` minus the shown percentages.

    Two aggregations: counts per (group, label), then per group. The second
    collects at most one small struct per distinct label of the group, so its
    size is bounded by the label dimension (cities), not by the row count.
    """
    per_label = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_label.groupBy(*keys).agg(
        F.sum("_n").alias(total_name),
        F.count(F.lit(1)).alias("_labels"),
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("neg"),
                                                     F.col(label).alias("name"),
                                                     F.col("_n").alias("n")))), 1, top).alias("_top"))
    pct = F.expr(f"transform(_top, x -> named_struct('name', x.name, 'pct', x.n * 100 div `{total_name}`))")
    return grouped.select(*keys, total_name, "_labels", pct.alias("_pct")).select(
        *keys, total_name,
        F.concat_ws(",",
                    F.transform("_pct", lambda x: F.concat(x["name"], F.lit(" "), x["pct"].cast("string"), F.lit("%"))),
                    F.when(F.col("_labels") > top, F.concat(
                        F.lit(remainder_label + " "),
                        (F.lit(100) - F.aggregate("_pct", F.lit(0).cast("bigint"), lambda acc, x: acc + x["pct"])).cast("string"),
                        F.lit("%")))).alias(remark_name))


def sorted_distinct(values: Column) -> Column:
    """Sorted distinct non-null values of a group (``collect_set`` skips nulls)."""
    return F.sort_array(F.collect_set(values))


def ordered_list(value: Column, *order: Column) -> Column:
    """All non-null values of a group, ordered by ``order`` (ascending)."""
    pairs = F.collect_list(F.when(value.isNotNull(), F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                                                              value.alias("_v"))))
    return F.transform(F.sort_array(pairs), lambda x: x["_v"])


def totals_by_grain(df: DataFrame, coarse: str, fine: str, aggs: Sequence[Column]) -> DataFrame:
    """Totals per ``coarse`` value (with ``fine`` null) and per ``(coarse, fine)``.

    Expressed as ``rollup`` so one shuffle (with map-side partial aggregation)
    computes both grains. The grand-total row is dropped, and so are detail
    rows whose ``fine`` value is null, which would collide with the coarse row.
    """
    level = F.grouping_id()
    return (df.rollup(coarse, fine).agg(*aggs, level.alias("_g"))
            .where((F.col("_g") == 1) | ((F.col("_g") == 0) & F.col(fine).isNotNull()))
            .drop("_g"))


def part_bounds(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Where the second to last of ``parts`` equally large parts of a column's values begin.

    A value lies in part ``1 + parts * b // n`` if ``b`` of all ``n`` values are smaller.
    One row with one array: for each part after the first its smallest possible value,
    null if no value gets there. Equal values are counted first and the distinct ones
    sorted by range, so that no task gets all rows, however often a value occurs.
    """
    shared_dir(df.sparkSession)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.groupBy(F.col(column).alias("value")).count().repartitionByRange(tasks, "value")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("part").agg(F.sum("count").alias("n")).select("part", F.sum("n").over(before).alias("start"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = counts.join(F.broadcast(starts), "part").select(
        "value", (F.coalesce("start", F.lit(0)) + F.coalesce(F.sum("count").over(within), F.lit(0))).alias("smaller"))
    total = counts.agg(F.sum("count")).scalar()
    return smaller.withColumn("n", total).agg(
        F.array(*[F.min(F.when(parts * F.col("smaller") >= k * F.col("n"), F.col("value"))) for k in range(1, parts)]))
