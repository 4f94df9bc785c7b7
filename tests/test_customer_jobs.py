"""Customer scores, alert rings, recommendations and erasure on small rows made up for the test."""

import json
import os

from pyspark.sql import functions as F

from shopflow.operators.aggregates import part_bounds
from shopflow.plans.customers import customer_value
from shopflow.plans.discovery import product_recommendations, search_conversion, worthwhile_candidates
from shopflow.plans.privacy import USER_OF, deleted_users, erase_users
from shopflow.plans.rings import coupon_abuse_rings
from shopflow.tables import read_table


def test_part_bounds_with_a_value_that_fills_most_parts(spark):
    values = spark.createDataFrame([(v,) for v in [1] * 7 + [2, 3, 4]], "v int")
    # Of ten values, none is smaller than 1, seven are smaller than 2, eight than 3, nine than 4.
    assert part_bounds(values, "v", 5).first()[0] == [2, 2, 2, 3]


def test_equal_customers_get_equal_scores(spark):
    orders = spark.createDataFrame([("a", "5"), ("b", "5"), ("b", "N/A"), ("c", "5.00"), ("d", "7"), ("e", None), (None, "9")], "user_id string, total_amount string")
    rows = customer_value(orders.withColumn("change_ts", F.lit("2026-03-02").cast("timestamp"))).collect()
    assert {r["user_id"]: (r["orders"], float(r["spent"]), r["recency_score"], r["frequency_score"], r["spend_score"]) for r in rows} == {
        "a": (1, 5, 1, 1, 2), "b": (2, 5, 1, 5, 2), "c": (1, 5, 1, 1, 2), "d": (1, 7, 1, 1, 5), "e": (1, 0, 1, 1, 1)}


def test_rings_follow_chains_and_keep_devices_and_accounts_apart(spark):
    alerts = spark.createDataFrame([("m3", ["u1", "u2", "u3"]), ("m2", ["u3", "u4", "m3"]), ("m2", ["u4", "u5", "u6"]), ("x", ["7", "8", "9"])],
                                   "mid string, uids array<string>")
    rows = coupon_abuse_rings(alerts).collect()
    got = {(r["member_type"], r["member"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 2 + 7 + 4
    assert got["device", "m3"] == got["account", "m3"] == got["account", "u6"] == ("m2", 2, 7, 3)
    assert got["account", "9"] == ("x", 1, 3, 1)


def test_actions_follow_the_latest_search_of_earlier_hours(spark):
    rows = [("s", "2026-03-02 09:59:00", "Red  Shoe", -1, None), ("s", "2026-03-02 12:00:00", None, 4, None), ("s", "2026-03-02 12:00:01", "hat", -1, None),
            ("s", "2026-03-02 12:00:01", "bag", -1, None), ("s", "2026-03-02 12:00:01", None, -1, "4,5"), ("t", "2026-03-02 12:00:00", " ", 4, None)]
    visits = spark.createDataFrame(rows, "session_id string, action_time string, search_keyword string, click_product_id long, order_product_ids string")
    got = {r["phrase"]: tuple(r)[1:] for r in search_conversion(visits.withColumn("pay_product_ids", F.lit(None).cast("string"))).collect()}
    assert got == {"red shoe": (1, 1, 0, 0, 0.0), "hat": (1, 0, 1, 0, 1.0), "bag": (1, 0, 0, 0, 0.0), None: (0, 1, 0, 0, None)}


def test_nearest_products_never_change_recommendations(spark, sf0001):
    visits = read_table(spark, sf0001, "visit_actions")
    few, all_ = ({tuple(r) for r in product_recommendations(visits, n=5, nearest=k).collect()} for k in (2, 100_000))
    assert few == all_ and len(few) > 100


def test_products_that_no_user_can_get_are_left_out(spark):
    # Product 1 is similar to forty products, product 2 to forty worse ones.
    rows = [(p, 100 * p + i, 1 / (p * 100 + i), i) for p in (1, 2) for i in range(1, 41)]
    similar = spark.createDataFrame(rows, "product_id long, candidate long, score double, place int")
    clicked = spark.createDataFrame([(7, 1), (7, 2), (8, 2)], "user_id long, product_id long")
    got = {(r["user_id"], r["candidate"]) for r in worthwhile_candidates(clicked, similar, 3).collect()}
    # User 7 clicked two products, one of which could be among the first four.
    assert got == {(7, 101), (7, 102), (7, 103), (7, 104), (8, 201), (8, 202), (8, 203)}


def test_erasure_removes_only_deleted_users_and_only_once(spark, sf0001, tmp_path):
    users = deleted_users(read_table(spark, sf0001, "row_changes")).union(spark.createDataFrame([("7",), ("nobody",)], "user_id string"))
    tables = {name: read_table(spark, sf0001, name) for name in USER_OF}
    removed = {}
    for r in erase_users(tables, users, str(tmp_path)).collect():
        removed[r["table_name"]] = removed.get(r["table_name"], 0) + r["rows_removed"]
    assert removed["visit_actions"] > 0
    kept = {name: read_table(spark, str(tmp_path), name) for name in USER_OF}
    for name, rows in kept.items():
        assert rows.count() == tables[name].count() - removed.get(name, 0)
        assert rows.exceptAll(tables[name]).count() == 0
    assert erase_users(kept, users, os.path.join(tmp_path, "again")).count() == 0


def test_erasure_keeps_malformed_messages(spark, tmp_path):
    values = [json.dumps({"uid": "12"}), json.dumps({"uid": 12}), json.dumps({"uid": "012"}), '{"uid": "12"', "null", "", None, json.dumps(["12"])]
    messages = spark.createDataFrame([(v,) for v in values], "value string")
    users = spark.createDataFrame([("12",)], "user_id string")
    assert [tuple(r) for r in erase_users({"event_msgs": messages}, users, str(tmp_path)).collect()] == [("event_msgs", "12", 2)]
    assert {r[0] for r in read_table(spark, str(tmp_path), "event_msgs").collect()} == set(values[2:])
