"""Lines that arrive late, text after a JSON value, and the first line of a source."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopflow.operators.records import EVENT_FIELDS, parse_log_records
from shopflow.plans.visits import area_top_products
from shopflow.sinks.upsert import compact_sums, read_batches
from shopflow.sources.lines import LineStreamReader
from shopflow.streaming.words import read_windowed_counts, stream_windowed_counts


def test_late_lines_count(spark, tmp_path):
    folder = tmp_path / "lines.parquet"
    folder.mkdir()
    # Three files a day apart, the newest read first.
    for k, day in enumerate((3, 2, 1)):
        rows = spark.createDataFrame([(k, f"2026-03-0{day} 00:00:01", "red Red red")], "line_id long, t string, line string")
        part = rows.select("line_id", F.to_timestamp("t").alias("recv_ts"), "line").toPandas()
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), folder / f"{k}.parquet", coerce_timestamps="us")
        os.utime(folder / f"{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    stream = spark.readStream.schema("line_id long, recv_ts timestamp, line string").option("maxFilesPerTrigger", 1).parquet(str(folder))
    table = str(tmp_path / "table")
    stream_windowed_counts(stream, table, str(tmp_path / "checkpoint"), "3 seconds")
    assert read_batches(spark, table).select("batch_id").distinct().count() == 3
    assert read_windowed_counts(spark, table).agg(F.sum("count")).first()[0] == 9
    compact_sums(spark, table, str(tmp_path / "compact"), ["window_start", "window_end", "word"], "count")
    assert read_windowed_counts(spark, str(tmp_path / "compact")).agg(F.sum("count")).first()[0] == 9


def test_text_after_a_json_object_is_rejected(spark):
    # Deliberately malformed messages, made up for the test; only the first two are valid.
    good = ['{"mid":"a","ts":1}', ' {"mid":"a","ts":"12"} \n']
    bad = ['{"mid":"a","ts":1} junk', '{"mid":"a","ts":1}]', '{"mid":"a","ts":1}}', '{"mid":"a","ts":1},{"b":2}',
           '{"mid":"a","ts":1}, "k":2', '{"mid":"a","ts":"12\\n"}', "", None, "null"]
    raw = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert {r.value for r in parse_log_records(raw, EVENT_FIELDS).where("valid").collect()} == set(good)


def test_line_source_serves_the_smallest_id(tmp_path):
    pq.write_table(pa.table({"line_id": [0, 5, 2], "line": ["a", "b", "c"]}), tmp_path / "0.parquet", write_statistics=False)
    reader = LineStreamReader({"path": str(tmp_path)})
    found = [row for part in reader.partitions(reader.initialOffset(), reader.latestOffset()) for batch in reader.read(part) for row in batch["line_id"].to_pylist()]
    assert found == [0, 2, 5]


def test_repeated_visit_rows_are_clicks(spark):
    visits = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "city_id long, click_product_id long")
    cities = spark.createDataFrame([(1, "Aix", "South")], "city_id long, city_name string, area string")
    products = spark.createDataFrame([(1, "lamp"), (2, "desk")], "product_id long, product_name string")
    got = area_top_products(visits, cities, products).orderBy("rank").collect()
    assert [(r.product_name, r.click_count, r.city_remark, r["rank"]) for r in got] == [("lamp", 2, "Aix 100%", 1), ("desk", 1, "Aix 100%", 2)]


def test_filters_do_not_parse_a_record_again(spark):
    # A record made up for the test.
    raw = spark.createDataFrame([(1, '{"mid": "m", "ts": 5, "evid": "coupon"}')], "msg_offset long, value string").repartition(1)
    coupons = parse_log_records(raw, EVENT_FIELDS).where("valid AND evid = 'coupon' AND ts > 1")
    # The text is parsed as an element, as a field and by itself.
    assert coupons._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") <= 3
    assert coupons.count() == 1
