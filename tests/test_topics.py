"""Settings and payloads of message topics; no broker is needed. Messages are made up."""

import datetime as dt
import json

from shopflow.plans.changes import route_changes
from shopflow.sinks.topics import ordered_records, producer_options, topic_records
from shopflow.sources.topics import decode_records, topic_options

FEED = ("change_seq long, change_ts timestamp, entry_type string, db_name string, table_name string, event_type string, "
        "rows array<array<struct<name string, value string>>>")


def test_a_subscription_starts_where_it_is_told():
    assert topic_options("b1:9092,b2:9092", "orders") == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "orders", "startingOffsets": "latest"}
    chosen = topic_options("b:9092", "orders", "earliest", {"maxOffsetsPerTrigger": "1000", "startingOffsets": "{}"})
    assert chosen["maxOffsetsPerTrigger"] == "1000" and chosen["startingOffsets"] == "{}"


def test_records_are_decoded_as_text(spark):
    now = dt.datetime(2026, 3, 2)
    rows = [(bytearray(b"7"), bytearray("{\"n\": \"é\"}".encode()), "orders", 0, 5, now, 0), (None, None, "orders", 1, 6, now, 0)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = decode_records(records)
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert [tuple(r)[:5] for r in got.collect()] == [("7", '{"n": "é"}', "orders", 0, 5), (None, None, "orders", 1, 6)]


def test_producers_wait_for_all_replicas():
    assert producer_options("b:9092") == {"kafka.bootstrap.servers": "b:9092", "kafka.acks": "all", "kafka.enable.idempotence": "true"}
    assert producer_options("b:9092", {"kafka.acks": "1", "kafka.enable.idempotence": "false"})["kafka.acks"] == "1"


def test_change_messages_keep_their_order_per_key(spark):
    changes = [(seq, dt.datetime(2026, 3, 2), "ROWDATA", "mall", "user_info", "UPDATE", [[("id", str(seq % 3)), ("name", None if seq == 4 else f"n{seq}")]])
               for seq in (9, 4, 7, 1, 3, 8)]
    records = ordered_records(route_changes(spark.createDataFrame(changes, FEED)))
    assert records.dtypes == [("topic", "string"), ("key", "string"), ("value", "string")]
    seen = {}
    for r in records.collect():
        message = json.loads(r.value)
        assert r.topic == "user_info" and message["id"] == r.key
        seen.setdefault(r.key, []).append(message["name"])
    assert seen == {"0": ["n3", "n9"], "1": ["n1", None, "n7"], "2": ["n8"]}


def test_records_may_have_no_key(spark):
    rows = spark.createDataFrame([(1, "a")], "n int, text string")
    assert [tuple(r) for r in topic_records(rows.selectExpr("'t' AS topic", "*"), "topic", None, "n").collect()] == [("t", None, "1")]
