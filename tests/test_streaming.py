"""Streams replayed from files built here: windows, restarts, replays and
late data. Lines and messages are made up for the test."""

import datetime as dt
import json
import uuid

import pytest

from pyspark.sql import functions as F

from shopflow.operators.text import windowed_word_counts
from shopflow.plans.logs import daily_active_devices
from shopflow.plans.users import interval_join
from shopflow.sinks.upsert import read_batches, write_batch
from shopflow.streaming.logs import read_alerts, read_daily_active, stream_coupon_alerts, stream_daily_active
from shopflow.streaming.words import read_running_totals, stream_running_totals

LINE_SCHEMA = "line_id long, recv_ts timestamp, line string"
RAW_SCHEMA = "msg_offset long, kafka_partition int, recv_ts timestamp, value string"
T0 = dt.datetime(2026, 3, 2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def drop_file(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_sliding_counts_match_hand_result(spark):
    rows = [(1, T0 + dt.timedelta(seconds=0), "a"), (2, T0 + dt.timedelta(seconds=5), "a"),
            (3, T0 + dt.timedelta(seconds=13), "a"), (4, T0 + dt.timedelta(seconds=7), "b")]
    out = windowed_word_counts(spark.createDataFrame(rows, LINE_SCHEMA), "12 seconds", "6 seconds").collect()
    got = sorted(((r["window_start"] - T0).total_seconds(), r["word"], r["count"]) for r in out)
    assert got == [(-6, "a", 2), (0, "a", 2), (0, "b", 1), (6, "a", 1), (6, "b", 1), (12, "a", 1)]


def test_running_totals_survive_restart(spark, folder):
    src, table, ckpt = f"{folder}/in", f"{folder}/table", f"{folder}/ckpt"
    drop_file(spark, [(1, T0, "a a b")], LINE_SCHEMA, src)
    schema = spark.read.parquet(src).schema
    stream_running_totals(spark.readStream.schema(schema).parquet(src), table, ckpt)
    drop_file(spark, [(2, T0, "a"), (3, T0, None), (4, T0, "  ")], LINE_SCHEMA, src)
    stream_running_totals(spark.readStream.schema(schema).parquet(src), table, ckpt)
    got = {r["word"]: r["count"] for r in read_running_totals(spark, table).collect()}
    assert got == {"a": 3, "b": 1}


def test_replayed_batch_changes_nothing(spark, folder):
    df = spark.createDataFrame([("k", 1)], "key string, v int")
    write_batch(df, folder, 0)
    write_batch(df, folder, 0)
    write_batch(spark.createDataFrame([("k", 2)], "key string, v int"), folder, 1)
    write_batch(spark.createDataFrame([("k", 2)], "key string, v int"), folder, 1)
    assert read_batches(spark, folder).count() == 2


def startup_rows(offsets_and_ts):
    return [(o, 0, T0, json.dumps({"mid": m, "uid": "1", "ts": ts})) for o, m, ts in offsets_and_ts]


def test_daily_active_stream_equals_batch_with_late_and_repeated_records(spark, folder):
    src = f"{folder}/in"
    first = startup_rows([(1, "m1", 50_000), (2, "m2", 70_000), (2, "m2", 70_000)])
    late = startup_rows([(3, "m1", 10_000), (4, "m3", 5)]) + [(5, 0, T0, "{broken")]
    drop_file(spark, first, RAW_SCHEMA, src)
    schema = spark.read.parquet(src).schema

    def run():
        stream_daily_active(spark.readStream.schema(schema).parquet(src), f"{folder}/t", f"{folder}/q", f"{folder}/c")

    run()
    drop_file(spark, late, RAW_SCHEMA, src)
    run()
    run()
    stream = sorted(tuple(r) for r in read_daily_active(spark, f"{folder}/t").collect())
    batch = sorted(tuple(r) for r in daily_active_devices(spark.read.parquet(src)).collect())
    assert stream == batch and len(stream) == 3
    assert [r["msg_offset"] for r in read_batches(spark, f"{folder}/q").collect()] == [5]


def test_coupon_stream_withdraws_alert_after_late_click(spark, folder):
    src = f"{folder}/in"
    base = 1_000_000 * 300_000
    coupons = [(i, 0, T0, json.dumps({"mid": "m", "uid": u, "evid": "coupon", "itemid": "1", "ts": base + s * 1000}))
               for i, (s, u) in enumerate([(0, "a"), (10, "b"), (20, "c")])]
    drop_file(spark, coupons, RAW_SCHEMA, src)
    schema = spark.read.parquet(src).schema

    def run():
        stream_coupon_alerts(spark.readStream.schema(schema).parquet(src), f"{folder}/e", f"{folder}/a",
                             f"{folder}/q", f"{folder}/c")

    run()
    assert read_alerts(spark, f"{folder}/a").count() == 6
    click = [(9, 0, T0, json.dumps({"mid": "m", "uid": "z", "evid": "clickItem", "ts": base + 15_000}))]
    drop_file(spark, click, RAW_SCHEMA, src)
    run()
    assert read_alerts(spark, f"{folder}/a").count() == 0


def test_interval_join_bounds_are_inclusive(spark):
    orders = spark.createDataFrame([("o1", T0)], "id string, change_ts timestamp")
    lines = spark.createDataFrame([
        ("l1", "o1", "s", "n", "1.0", T0 - dt.timedelta(seconds=50)),
        ("l2", "o1", "s", "n", "1.0", T0 + dt.timedelta(seconds=100)),
        ("l3", "o1", "s", "n", "1.0", T0 + dt.timedelta(seconds=101)),
        ("l4", "o2", "s", "n", "1.0", T0)],
        "id string, order_id string, sku_id string, sku_name string, order_price string, line_ts timestamp")
    got = sorted(r["order_detail_id"] for r in interval_join(orders, lines).collect())
    assert got == ["l1", "l2"]


def test_coupon_stream_in_three_arrivals_equals_batch(spark, data_root, folder):
    import os

    from shopflow.plans.logs import coupon_alerts, parse_events
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "event_msgs.parquet"))
    src = f"{folder}/in"
    cuts = raw.agg(F.percentile_approx("msg_offset", [0.33, 0.66])).first()[0]
    parts = [F.col("msg_offset") <= cuts[0],
             (F.col("msg_offset") > cuts[0]) & (F.col("msg_offset") <= cuts[1]),
             F.col("msg_offset") > cuts[1]]
    for part in parts:
        raw.where(part).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src)
    stream_coupon_alerts(stream, f"{folder}/e", f"{folder}/a", f"{folder}/q", f"{folder}/c")
    alerts = read_alerts(spark, f"{folder}/a")
    assert dict(alerts.dtypes)["alert_date"] == "string"
    got = sorted(tuple(map(str, r)) for r in alerts.collect())
    want = sorted(tuple(map(str, r)) for r in coupon_alerts(parse_events(raw)).collect())
    assert got == want and len(want) > 0


def test_documents_replace_by_id_and_append_without(spark, folder):
    from shopflow.sinks.upsert import latest_documents
    schema = "doc_id string, body string"
    write_batch(spark.createDataFrame([("1", "a"), (None, "x")], schema), folder, 0)
    write_batch(spark.createDataFrame([("1", "b"), (None, "y")], schema), folder, 1)
    got = sorted((r["doc_id"] or "", r["body"]) for r in latest_documents(read_batches(spark, folder), "doc_id").collect())
    assert got == [("", "x"), ("", "y"), ("1", "b")]


def test_table_stream_reads_single_file_and_folder_tables(spark, data_root, folder):
    import os

    from shopflow.tables import read_table_stream
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "search_lines.parquet"))
    source.repartition(3).write.parquet(f"{folder}/data/search_lines.parquet")
    for data_dir in (os.path.join(data_root, "sf0.001"), f"{folder}/data"):
        out = f"{folder}/out-{abs(hash(data_dir))}"
        query = (read_table_stream(spark, data_dir, "search_lines").writeStream.format("parquet")
                 .option("checkpointLocation", out + "-ckpt").option("path", out)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.read.parquet(out).count() == source.count()


def test_compacted_table_keeps_results_and_takes_later_batches(spark, folder):
    from shopflow.sinks.upsert import compact
    src, table, ckpt = f"{folder}/in", f"{folder}/table", f"{folder}/ckpt"
    drop_file(spark, [(1, T0, "a a b")], LINE_SCHEMA, src)
    schema = spark.read.parquet(src).schema
    stream_running_totals(spark.readStream.schema(schema).parquet(src), table, ckpt)
    drop_file(spark, [(2, T0, "b c")], LINE_SCHEMA, src)
    stream_running_totals(spark.readStream.schema(schema).parquet(src), table, ckpt)
    compact(spark, table, f"{folder}/compacted", ["word"])
    assert read_batches(spark, f"{folder}/compacted").count() == 3
    drop_file(spark, [(3, T0, "a d")], LINE_SCHEMA, src)
    stream_running_totals(spark.readStream.schema(schema).parquet(src), f"{folder}/compacted", ckpt)
    got = {r["word"]: r["count"] for r in read_running_totals(spark, f"{folder}/compacted").collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "d": 1}


def arrivals(feed, folder, newest_first=False):
    """The change feed in three files, and a stream that reads them one by one."""
    cuts = feed.agg(F.percentile_approx("change_seq", [0.33, 0.66])).first()[0]
    parts = [F.col("change_seq") <= cuts[0], (F.col("change_seq") > cuts[0]) & (F.col("change_seq") <= cuts[1]), F.col("change_seq") > cuts[1]]
    for part in reversed(parts) if newest_first else parts:
        feed.where(part).coalesce(1).write.mode("append").parquet(folder)
    return feed.sparkSession.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_change_streams_in_three_arrivals_equal_batch(spark, sf001, folder):
    from shopflow.plans.changes import ORDER_COLUMNS, ORDER_FIELDS, USER_FIELDS, finish_orders, order_facts
    from shopflow.plans.users import user_dimension
    from shopflow.streaming.changes import publish_changes, read_keyed, stream_keyed_topic, topic_stream
    feed = spark.read.parquet(f"{sf001}/row_changes.parquet")
    publish_changes(arrivals(feed, f"{folder}/in"), f"{folder}/topics", f"{folder}/tc")
    stream_keyed_topic(topic_stream(spark, f"{folder}/topics", "order_info"), ORDER_FIELDS, f"{folder}/o", f"{folder}/oc")
    got_orders = sorted(map(str, finish_orders(read_keyed(spark, f"{folder}/o", ORDER_FIELDS)).select(*ORDER_COLUMNS).collect()))
    assert got_orders == sorted(map(str, order_facts(feed).collect()))

    stream_keyed_topic(topic_stream(spark, f"{folder}/topics", "user_info"), USER_FIELDS, f"{folder}/u", f"{folder}/uc")
    got_users = sorted(map(str, read_keyed(spark, f"{folder}/u", USER_FIELDS).select(*USER_FIELDS).collect()))
    assert got_users == sorted(map(str, user_dimension(feed).collect()))


def test_pairs_do_not_depend_on_arrival_order(spark, sf001, folder):
    from shopflow.plans.users import order_line_interval_join_job
    from shopflow.streaming.changes import stream_order_lines
    feed = spark.read.parquet(f"{sf001}/row_changes.parquet")
    want = sorted(map(str, order_line_interval_join_job(spark, sf001).collect()))
    assert sorted(map(str, stream_order_lines(arrivals(feed, f"{folder}/in", newest_first=True), folder).collect())) == want and len(want) > 2000


def insert(seq, seconds, table, **values):
    """An insert entry of the change feed, made up for the test."""
    return (seq, T0 + dt.timedelta(seconds=seconds), "ROWDATA", "mall", table, "INSERT", [list(values.items())])


def test_pairs_use_the_latest_insert_of_an_order(spark, sf001, folder):
    from shopflow.streaming.changes import stream_order_lines
    schema = spark.read.parquet(f"{sf001}/row_changes.parquet").schema
    # Order 1 is inserted again 300 seconds later: line a loses it, line b gains it.
    batches = [[insert(10, 0, "order_info", id="1"), insert(11, 5, "order_detail", id="a", order_id="1"), insert(12, 250, "order_detail", id="b", order_id="1")],
               [insert(13, 300, "order_info", id="1")],
               [insert(9, 280, "order_info", id="1"), insert(14, 401, "order_detail", id="c", order_id="1")]]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        pairs = stream_order_lines(spark.readStream.schema(schema).parquet(f"{folder}/in"), folder)
        seen.append(sorted((r.order_detail_id, (r.order_ts - T0).total_seconds()) for r in pairs.collect()))
    assert seen == [[("a", 0)], [("b", 300)], [("b", 300)]]


def test_upserts_are_merged_by_bucket(spark, folder):
    from shopflow.sinks.keyed import read_rows, upsert_rows
    schema, want = "key STRING, seq INT, value INT", {}
    for batch in [*range(7), 6]:
        # Key x0 changes in every batch; batch 6 is replayed.
        rows = [("x0", batch, batch)] + [(f"k{i}", batch, batch) for i in range(batch * 3, batch * 3 + 5)] + [(None, -batch, batch)]
        want |= {k: v for k, _, v in rows if k is not None} | ({None: 0} if batch == 0 else {})
        upsert_rows(spark.createDataFrame(rows, schema), folder, batch, ["key"], ["seq"], buckets=4, merge_every=3)
        assert {r.key: r.value for r in read_rows(spark, folder, schema, ["key"], ["seq"]).collect()} == want
    # Reading takes the merged rows and no change that they contain.
    plan = read_rows(spark, folder, schema, ["key"], ["seq"])
    assert all("/upto=6/" in f or "/upto=3/" in f for f in plan.inputFiles() if "/merged/" in f)
    assert spark.read.parquet(f"{folder}/merged").where("upto = 6").count() == len(want)


def test_a_second_run_goes_on_where_the_first_ended(spark, sf001, folder):
    from shopflow.cli import main
    from shopflow.sinks.upsert import read_batches
    lines = spark.read.parquet(f"{sf001}/search_lines.parquet")
    data, state, totals = f"{folder}/data", f"{folder}/state", []
    for part in ("line_id % 2 = 0", "line_id % 2 = 1"):
        lines.where(part).repartition(2).write.mode("append").parquet(f"{data}/search_lines.parquet")
        assert main(["run", "running_word_totals", data, "--state", state, "--output", f"{folder}/out"], spark) == 0
        totals.append(spark.read.parquet(f"{folder}/out").agg(F.sum("count")).first()[0])
    from shopflow.operators.text import word_count
    assert totals[0] < totals[1] == word_count(lines).agg(F.sum("count")).first()[0]
    assert read_batches(spark, f"{state}/running_word_totals/table").select("batch_id").distinct().count() == 2
    assert spark.conf.get("spark.shopflow.state", "") == ""


def test_each_queued_batch_is_summed_alone(spark, folder):
    from shopflow.streaming.files import read_batch_sums, stream_batch_sums
    for copy in range(5):
        spark.createDataFrame([(f"c{copy}", float(v)) for v in range(1, 6)], "create_date string, total_amount double") \
            .coalesce(1).write.mode("append").parquet(f"{folder}/queue")
    schema = spark.read.parquet(f"{folder}/queue").schema
    stream_batch_sums(spark, f"{folder}/queue", schema, "create_date", "total_amount", f"{folder}/t", f"{folder}/c")
    sums = [float(r["amount_sum"]) for r in read_batch_sums(spark, f"{folder}/t", "create_date").collect()]
    assert sums == [15.0] * 5 and sum(sums) == 75.0
    assert read_batches(spark, f"{folder}/t").select("batch_id").distinct().count() == 5


def test_daily_active_stream_records_stage_counts(spark, folder):
    src = f"{folder}/in"
    drop_file(spark, startup_rows([(1, "m1", 50_000), (2, "m2", 70_000), (2, "m2", 70_000)]), RAW_SCHEMA, src)
    schema = spark.read.parquet(src).schema

    def run():
        stream_daily_active(spark.readStream.schema(schema).parquet(src), f"{folder}/t", f"{folder}/q",
                            f"{folder}/c", counts=f"{folder}/n")

    run()
    drop_file(spark, startup_rows([(3, "m1", 60_000), (4, "m3", 5), (5, "m3", 6)]) + [(6, 0, T0, "{bad")],
              RAW_SCHEMA, src)
    run()
    got = {(r["batch_id"], r["stage"]): r["rows"] for r in read_batches(spark, f"{folder}/n").collect()}
    assert got == {(0, "received"): 3, (0, "unseen"): 3, (0, "first_per_device"): 2,
                   (1, "received"): 4, (1, "unseen"): 2, (1, "first_per_device"): 1}
