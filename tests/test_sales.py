"""Reports over orders and visits on a few rows invented for these tests."""

import datetime as dt

from shopflow.plans.journeys import category_funnel, page_flow
from shopflow.streaming.changes import sku_totals

FEED = ("change_seq long, change_ts timestamp, entry_type string, db_name string, table_name string, event_type string, "
        "rows array<array<struct<name: string, value: string>>>")


def feed(spark, table, *entries):
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(seq, at, "ROWDATA", "mall", table, kind, [list(image.items()) for image in images])
                                  for seq, kind, *images in entries], FEED)


def test_unreadable_lines_count_without_revenue(spark):
    lines = spark.createDataFrame([("a", "2", "1.50"), ("a", "1", "N/A"), ("b", "x", "1")], "sku_id string, sku_num string, order_price string")
    got = {r["sku_id"]: (r["lines"], r["units"], r["revenue"] and str(r["revenue"])) for r in sku_totals(lines).collect()}
    assert got == {"a": (2, 2, "3.00"), "b": (1, None, None)}


def test_page_flow_crosses_hours(spark):
    views = [("s", "2026-03-02 10:59:59", 1), ("s", "2026-03-02 10:59:59", 1), ("s", "2026-03-02 11:00:00", 2),
             ("s", "2026-03-02 13:00:00", 1), ("t", "2026-03-02 10:00:00", 1)]
    got = page_flow(spark.createDataFrame(views, "session_id string, action_time string, page_id long"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1, 3, 1 / 3), (2, 1, 1, 1, 1.0)]


def test_category_funnel_counts_listed_products(spark):
    rows = [(5, None, None), (-1, "5,5,x", None), (-1, None, "5,7")]
    got = category_funnel(spark.createDataFrame(rows, "click_category_id long, order_category_ids string, pay_category_ids string"))
    assert sorted(map(tuple, got.collect())) == [(5, 1, 2, 1), (7, 0, 0, 1)]
