"""Session and replica streams over files that arrive in several runs. Messages and
changes are made up for the test."""

import json

import pytest

from shopflow.streaming.replica import read_replica, stream_replica
from shopflow.streaming.sessions import GAP_MS, read_sessions, stream_sessions

MESSAGES = "msg_offset long, value string"
CHANGES = ("change_seq long, entry_type string, db_name string, table_name string, event_type string, "
           "rows array<array<struct<name:string,value:string>>>")


@pytest.fixture
def arrive(spark, tmp_path):
    def run(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        return spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
    return run


def message(ts, mid="m", **fields):
    return json.dumps({"mid": mid, "ts": ts, **fields})


def test_late_record_joins_sessions_and_redelivery_counts_once(spark, tmp_path, arrive):
    run, late = f"{tmp_path}/run", 2 * GAP_MS
    first = {"startup": arrive("startup", [(1, message(0, uid="a")), (1, message(0, uid="a")), (2, "{")], MESSAGES),
             "event": arrive("event", [(1, message(late, uid="b", evid="clickItem")), (2, message(2**63 - 1, evid="addCart")), (3, message(-5, "old"))], MESSAGES)}
    stream_sessions(first, run)
    assert sorted(tuple(r) for r in read_sessions(spark, run).collect()) == [
        ("m", 0, 0, 1, 0, 0, 0, 1), ("m", late, late, 0, 1, 1, 0, 1), ("m", 2**63 - 1, 2**63 - 1, 0, 1, 0, 1, 0), ("old", -5, -5, 0, 1, 0, 0, 0)]
    arrive("startup", [(1, message(0, uid="a")), (3, message(GAP_MS, uid="a"))], MESSAGES)
    stream_sessions(first, run)
    assert ("m", 0, late, 2, 1, 1, 0, 2) in {tuple(r) for r in read_sessions(spark, run).collect()}
    assert read_sessions(spark, run).count() == 3


def change(seq, kind, *images, table="t"):
    return seq, "ROWDATA", "mall", table, kind, [list(image.items()) for image in images]


def test_replica_is_the_same_in_any_order_of_arrival(spark, tmp_path, arrive):
    changes = [change(1, "INSERT", {"id": "1", "a": "x", "b": "y"}, {"id": "2", "a": "x"}), change(2, "UPDATE", {"id": "1", "a": None}),
               change(3, "DELETE", {"id": "2"}), change(4, "UPDATE", {"id": "2", "a": "gone"}), change(5, "UPDATE", {"id": "3", "a": "new"}, {"a": "no id"}),
               change(6, "DELETE", {"id": "4"}), change(7, "INSERT", {"id": "4", "b": "back"}), change(8, "TRUNCATE", {"id": "1"}),
               change(9, "UPDATE", {"id": "5", "name": "changed"}, table="user_info"), change(10, "DELETE", {"id": "6"}, table="user_info")]
    accounts = spark.createDataFrame([(5, "n", None), (6, "m", None)], "id long, name string, create_time timestamp")
    want = {("t", "1", "id", "1"), ("t", "1", "a", None), ("t", "1", "b", "y"), ("t", "3", "id", "3"), ("t", "3", "a", "new"), ("t", "4", "id", "4"), ("t", "4", "b", "back"),
            ("user_info", "5", "id", "5"), ("user_info", "5", "name", "changed"), ("user_info", "5", "create_time", None)}
    for name, order in (("forward", changes), ("backward", changes[::-1])):
        for part in (order[:4], order[2:7], order[7:]):  # some changes are delivered twice
            stream_replica(arrive(name, part, CHANGES), f"{tmp_path}/run-{name}")
        rows = [tuple(r) for r in read_replica(spark, f"{tmp_path}/run-{name}", {"user_info": accounts}).collect()]
        assert len(rows) == len(want) and set(rows) == want
