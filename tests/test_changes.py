"""Change-feed routing and order facts on entries built here (made up for
the test)."""

import datetime as dt

from shopflow.plans.changes import order_facts, route_changes
from shopflow.plans.users import lookup_buyers, user_dimension

SCHEMA = ("change_seq long, change_ts timestamp, entry_type string, db_name string, table_name string, "
          "event_type string, rows array<array<struct<name:string,value:string>>>")
T0 = dt.datetime(2026, 3, 2)


def entry(seq, table, kind, *images, db="mall"):
    rows = [[{"name": k, "value": v} for k, v in img.items()] for img in images]
    return (seq, T0 + dt.timedelta(seconds=seq), "ROWDATA", db, table, kind, rows)


def test_router_keeps_inserts_and_user_updates(spark):
    entries = []
    seq = 0
    for table in ("order_info", "order_detail", "user_info"):
        for kind in ("INSERT", "UPDATE", "DELETE"):
            seq += 1
            entries.append(entry(seq, table, kind, {"id": str(seq)}))
    entries.append(entry(1, "order_info", "INSERT", {"id": "1"}))  # replayed copy
    entries.append(entry(99, "order_info", "INSERT", {"id": "9"}, db="mall_archive"))
    entries.append((100, T0, "TRANSACTIONEND", "mall", "order_info", None, None))
    out = route_changes(spark.createDataFrame(entries, SCHEMA)).collect()
    assert sorted((r["topic"], r["change_seq"]) for r in out) == [
        ("order_detail", 4), ("order_info", 1), ("user_info", 7), ("user_info", 8)]


def test_order_facts_latest_insert_and_parsing(spark):
    entries = [
        entry(1, "order_info", "INSERT", {"id": "1", "total_amount": "12.5", "consignee_tel": "13812345678",
                                          "create_time": "2020-11-07 09:05:00"}),
        entry(2, "order_info", "INSERT", {"id": "2", "total_amount": "12.5O", "create_time": "2020/11/07"},
              {"id": "3", "total_amount": "", "consignee_tel": "123"}),
        entry(3, "order_info", "INSERT", {"id": "1", "total_amount": "N/A"}, {"id": "1", "total_amount": "7.25"}),
    ]
    out = {r["id"]: r for r in order_facts(spark.createDataFrame(entries, SCHEMA)).collect()}
    assert out["1"]["total_amount"] == 7.25 and out["1"]["create_time"] is None
    assert out["2"]["total_amount"] is None and (out["2"]["create_date"], out["2"]["create_hour"]) == ("2020/11/07", "")
    assert out["3"]["consignee_tel"] == "*******" and out["3"]["total_amount"] is None


def test_user_dimension_later_sequence_wins_whole(spark):
    entries = [entry(2, "user_info", "UPDATE", {"id": "7", "gender": None, "user_level": "2"}),
               entry(1, "user_info", "INSERT", {"id": "7", "gender": "F", "user_level": "1", "birthday": "2000-01-01"}),
               entry(3, "user_info", "DELETE", {"id": "7"})]
    out = user_dimension(spark.createDataFrame(entries, SCHEMA)).collect()
    assert [(r["id"], r["gender"], r["user_level"], r["birthday"]) for r in out] == [("7", None, "2", None)]


def test_lookup_prefers_whole_primary_record(spark):
    orders = spark.createDataFrame([("o1", "1"), ("o2", "2"), ("o3", "3"), ("o4", None)], "order_id string, user_id string")
    dim = spark.createDataFrame([("1", "5", None, "1990-01-01")], "id string, user_level string, gender string, birthday string")
    accounts = spark.createDataFrame([(1, "1", "F", dt.date(1980, 1, 1)), (2, "2", " M", None)],
                                     "id long, user_level string, gender string, birthday date")
    got = {r["order_id"]: (r["source"], r["user_level"], r["gender"], r["birthday"])
           for r in lookup_buyers(orders, dim, accounts).collect()}
    assert got == {"o1": ("primary", "5", None, "1990-01-01"), "o2": ("fallback", "2", " M", None),
                   "o3": (None, None, None, None), "o4": (None, None, None, None)}


def test_published_messages_keep_change_order_per_key(spark, tmp_path):
    from pyspark.sql import functions as F

    from shopflow.sinks.topics import publish_to_folder
    entries = [entry(s, "user_info", "UPDATE", {"id": str(s % 3), "v": str(s)}) for s in range(1, 40)]
    routed = route_changes(spark.createDataFrame(entries, SCHEMA).repartition(4))
    path = str(tmp_path / "topics")
    publish_to_folder(routed, path, partitions=3)
    files = (spark.read.parquet(path).withColumn("file", F.input_file_name())
             .groupBy("msg_key").agg(F.count_distinct("file").alias("files")).collect())
    assert all(r["files"] == 1 for r in files)
    for key in ("0", "1", "2"):
        seqs = [r["change_seq"] for r in spark.read.parquet(path).where(F.col("msg_key") == key).collect()]
        assert seqs == sorted(seqs)


def test_outer_match_keeps_rows_with_null_keys(spark):
    from shopflow.plans.users import full_outer_match
    orders = spark.createDataFrame([("o1", "t1"), (None, "t2"), ("o3", "t3")], "id string, create_time string")
    lines = spark.createDataFrame([("l1", "o1", "s1"), ("l2", None, "s2"), ("l3", "o9", "s3"), ("l4", "o1", "s4")],
                                  "id string, order_id string, sku_id string")
    got = sorted(tuple(x or "" for x in r) for r in full_outer_match(orders, lines).collect())
    assert got == [("", "", "t2", ""), ("", "l2", "", "s2"), ("o1", "l1", "t1", "s1"), ("o1", "l4", "t1", "s4"),
                   ("o3", "", "t3", ""), ("o9", "l3", "", "s3")]
