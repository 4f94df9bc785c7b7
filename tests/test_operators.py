"""Operators on small rows built here (ties, nulls, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators.aggregates import share_remark, totals_by_grain
from shopflow.operators.cells import apply_edits, filtered_scan, point_reads, range_scan
from shopflow.operators.relational import first_per_key, latest_by_key, page, top_n_per_group, with_position
from shopflow.operators.search import query_tokens, tokens


def test_share_remark_with_and_without_remainder(spark):
    rows = [("p", c) for c in "AAAAABBBC"] + [("q", c) for c in "AAB"] + [("r", "Z")]
    out = share_remark(spark.createDataFrame(rows, "g string, city string"), ["g"], "city",
                       total_name="n", remark_name="remark")
    got = {r["g"]: (r["n"], r["remark"]) for r in out.collect()}
    assert got == {"p": (9, "A 55%,B 33%,其他 12%"), "q": (3, "A 66%,B 33%"), "r": (1, "Z 100%")}


def test_share_remark_breaks_ties_by_name(spark):
    rows = [("g", c) for c in "BBAACC"]
    out = share_remark(spark.createDataFrame(rows, "g string, city string"), ["g"], "city").first()
    assert out["remark"] == "A 33%,B 33%,其他 34%"


def test_top_n_keeps_ties(spark):
    rows = [("x", "a", 9), ("x", "b", 7), ("x", "c", 5), ("x", "d", 5), ("x", "e", 1)]
    out = top_n_per_group(spark.createDataFrame(rows, "g string, k string, n long"), ["g"], F.col("n").desc(), 3)
    assert sorted((r["k"], r["rank"]) for r in out.collect()) == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_positions_follow_the_order_without_gaps(spark):
    rows = spark.range(997).selectExpr("id", "id * 37 % 11 AS price")
    ranked = with_position(rows, [F.col("price").desc(), F.col("id")], partitions=5)
    assert dict(ranked.dtypes)["position"] == "bigint"
    want = sorted(((r.price, r.id) for r in rows.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.price, r.id) for r in sorted(ranked.collect(), key=lambda r: r.position)] == want
    assert {r.position for r in ranked.collect()} == set(range(1, 998))
    assert "Python" not in ranked._jdf.queryExecution().toString() and "InArrow" not in ranked._jdf.queryExecution().toString()


def test_page_returns_requested_slice(spark):
    df = spark.range(1, 26).withColumn("score", F.lit(1.0))
    got = [r["id"] for r in page(df, [F.col("score").desc(), F.col("id")], 10, 10).collect()]
    assert got == list(range(11, 21))


def test_latest_and_first_per_key(spark):
    rows = [("u1", 2, "new"), ("u1", 1, "old"), ("u1", 2, "new"), ("u2", 5, None)]
    df = spark.createDataFrame(rows, "id string, seq long, v string")
    assert {r["id"]: r["v"] for r in latest_by_key(df, ["id"], ["seq"]).collect()} == {"u1": "new", "u2": None}
    assert {r["id"]: r["v"] for r in first_per_key(df, ["id"], ["seq"]).collect()} == {"u1": "old", "u2": None}


def test_totals_by_grain_sums_match(spark):
    rows = [("d1", "01"), ("d1", "01"), ("d1", "02"), ("d2", "00"), (None, None)]
    out = totals_by_grain(spark.createDataFrame(rows, "d string, h string"), "d", "h", [F.count(F.lit(1)).alias("n")])
    got = sorted(((r["d"] or ""), (r["h"] or ""), r["n"]) for r in out.collect())
    assert got == [("", "", 1), ("d1", "", 3), ("d1", "01", 2), ("d1", "02", 1), ("d2", "", 1), ("d2", "00", 1)]


CELL_SCHEMA = "row_key string, family string, qualifier string, cell_ts long, value string"


def test_range_scan_in_byte_order(spark):
    rows = [(k, "info", "name", 1, k) for k in ["1001", "10010", "1002", "1003", "1000"]]
    out = range_scan(spark.createDataFrame(rows, CELL_SCHEMA), "1001", "1003").collect()
    assert [r["row_key"] for r in out] == ["1001", "10010", "1002"]


def test_filtered_scan_returns_every_cell_of_matching_rows(spark):
    rows = [("1002", "info", "sex", 1, "female"), ("1002", "info", "name", 1, "a"), ("1002", "stats", "visits", 1, "3"),
            ("1012", "info", "sex", 1, "male"), ("1020", "info", "name", 1, "b"),
            ("1001", "info", "sex", 1, "female"), ("1032", "info", "sex", 1, "Female"),
            ("1042", "info", "sex", 1, "male"), ("1042", "info", "sex", 2, "female")]
    out = filtered_scan(spark.createDataFrame(rows, CELL_SCHEMA), "2", "info", "sex", "female").collect()
    assert sorted((r["row_key"], r["qualifier"]) for r in out) == [
        ("1002", "name"), ("1002", "sex"), ("1002", "visits"), ("1042", "sex")]


def test_apply_edits_order_matters(spark):
    cells = spark.createDataFrame([("r", "info", "a", 5, "v5"), ("r", "info", "b", 1, "b1")], CELL_SCHEMA)
    edits = spark.createDataFrame([
        (1, 7, "put", "r", "info", "a", "v7"),
        (2, 8, "delete", "r", "info", "a", None),
        (3, 3, "put", "r", "info", "a", "v3"),
        (4, 9, "delete", "x", "info", "a", None),
        (5, 1, "put", "r", "info", "b", "b1-later"),
    ], "edit_seq long, edit_ts long, op string, row_key string, family string, qualifier string, value string")
    got = {r["qualifier"]: (r["cell_ts"], r["value"]) for r in apply_edits(cells, edits).collect()}
    assert got == {"a": (3, "v3"), "b": (1, "b1-later")}


def test_point_reads_only_existing(spark):
    cells = spark.createDataFrame([("r", "info", "a", 1, "x"), ("r", "info", "a", 2, "y")], CELL_SCHEMA)
    req = spark.createDataFrame([("r", "info", "a"), ("r", "info", "a"), ("r", "info", "zz")],
                                "row_key string, family string, qualifier string")
    assert [(r["cell_ts"], r["value"]) for r in point_reads(cells, req).collect()] == [(2, "y")]


def test_search_tokens(spark):
    assert query_tokens("red 篮球") == ["red", "篮", "球"]
    assert query_tokens("Red, RED café2") == ["red", "café2"]
    df = spark.createDataFrame([("Brisk red 篮球 X89",), ("游泳",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["brisk", "red", "篮", "球", "x89"], ["游", "泳"], None]


def test_explode_skips_null_and_empty(spark):
    from shopflow.operators.relational import explode_array, explode_map
    df = spark.createDataFrame([(1, ["a", "b"], {"k": "v"}), (2, None, None), (3, [], {})],
                               "id int, arr array<string>, m map<string,string>")
    assert sorted((r["id"], r["col"]) for r in explode_array(df, "arr", ["id"]).collect()) == [(1, "a"), (1, "b")]
    assert [(r["id"], r["key"], r["value"]) for r in explode_map(df, "m", ["id"]).collect()] == [(1, "k", "v")]


def test_registered_mean_does_not_depend_on_partitions(spark):
    from shopflow.functions.java import register_aggregate
    register_aggregate(spark, "mean_amount")
    rows = spark.range(2000).selectExpr("id % 3 AS k", "CASE WHEN id % 7 > 0 THEN rand(5) * 1000 END AS x").persist()
    sql = "SELECT k, mean_amount(x) AS m, avg(x) AS a FROM {t} GROUP BY k ORDER BY k"
    first, *others = [spark.sql(sql, t=rows.repartition(n)).collect() for n in (1, 3, 16)]
    assert all([r.m for r in other] == [r.m for r in first] for other in others)
    assert all(r.m == pytest.approx(r.a, rel=1e-12) for r in first)
    assert spark.sql("SELECT mean_amount(x) FROM {t}", t=rows.where("x < 0")).first()[0] is None
    assert str(spark.sql("SELECT mean_amount(double(x)) FROM VALUES ('NaN'), ('1') AS t(x)").first()[0]) == "nan"


def test_match_text_on_single_han_character(spark):
    from shopflow.operators.search import match_text, term_filter
    df = spark.createDataFrame([(1, "篮球", "0621"), (2, "游泳", "0621"), (3, "篮球", "0622")],
                               "id int, favo string, class_id string")
    hits = match_text(term_filter(df, "class_id", "0621"), "favo", "球")
    assert [r["id"] for r in hits.collect()] == [1]


def test_query_tables_chains_views(spark):
    from shopflow.sources.files import query_tables
    visits = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "click_product_id long, city_id long")
    cities = spark.createDataFrame([(10, "North"), (20, "South")], "city_id long, area string")
    joined = query_tables(spark, "SELECT v.click_product_id, c.area FROM v JOIN c USING (city_id)",
                          {"v": visits, "c": cities})
    out = query_tables(spark, "SELECT area, count(*) AS n FROM j GROUP BY area ORDER BY area", {"j": joined})
    assert [(r["area"], r["n"]) for r in out.collect()] == [("North", 2), ("South", 1)]


def test_search_reads_only_the_postings_of_its_terms(spark, tmp_path):
    from math import log

    from shopflow.operators.search import build_index, search_index
    names = [(1, "red lamp"), (2, "red red chair big"), (3, "blue lamp"), (4, None), (5, "--")]
    build_index(spark.createDataFrame(names, "id long, name string"), "id", "name", str(tmp_path))
    got = {r.id: r.score for r in search_index(spark, str(tmp_path), "RED, sofa").collect()}
    # Four texts of 2 tokens on average, two of them with "red": idf = ln(1 + 2.5 / 2.5).
    assert got == {1: pytest.approx(log(2) * 2.2 / (1 + 1.2)), 2: pytest.approx(log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 2)))}
    assert search_index(spark, str(tmp_path), "sofa").count() == search_index(spark, str(tmp_path), "").count() == 0
    assert "In(term" in search_index(spark, str(tmp_path), "red lamp")._jdf.queryExecution().toString()


def scanned_rows(df):
    """Rows that a query's scan read from its files, before any filter."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_stored_cells_are_read_by_key(spark, tmp_path):
    from shopflow.operators.cells import range_scan, write_cells
    cells = spark.range(40000).selectExpr("lpad(string(id * 7919 % 40000), 5, '0') AS row_key", "'info' AS family", "'a' AS qualifier", "1L AS cell_ts", "uuid() AS value")
    write_cells(cells, str(tmp_path / "cells"), row_group_bytes=64 << 10)
    stored = spark.read.parquet(str(tmp_path / "cells"))
    in_range = stored.where("row_key >= '20000' AND row_key < '20100'")
    assert scanned_rows(in_range) < 8000
    # A key that no row group holds, though it lies in the range of one.
    assert scanned_rows(stored.where("row_key = '20000x'")) == 0
    assert range_scan(stored, "20000", "20100").count() == 100
    keys = spark.createDataFrame([("00007", "info", "a"), ("none", "info", "a")], "row_key string, family string, qualifier string")
    assert [r.row_key for r in point_reads(stored, keys).collect()] == ["00007"]


def test_larger_tables_are_dealt_to_more_tasks(spark):
    from shopflow.operators.relational import tasks_for
    assert tasks_for(spark.range(100), rows=3) == 34
    assert tasks_for(spark.range(100)) == tasks_for(spark.range(0)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
