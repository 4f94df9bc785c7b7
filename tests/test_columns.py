"""Column expressions on small rows built here, including null and odd ones."""

from pyspark.sql import functions as F

from shopflow.functions.columns import (
    age_years,
    date_of_epoch_ms,
    hour_of_epoch_ms,
    mask_phone,
    minute_key,
    split_date,
    split_hour,
    string_length,
)
from shopflow.functions.sql import register_sql_functions
from shopflow.operators.text import space_tokens


def col_values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_date_and_hour_of_epoch_ms(spark):
    rows = [(0,), (86_399_999,), (86_400_000,), (-1,), (1772409708238,), (None,)]
    dates = col_values(spark, rows, "ts long", date_of_epoch_ms("ts"))
    hours = col_values(spark, rows, "ts long", hour_of_epoch_ms("ts"))
    assert dates == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31", "2026-03-02", None]
    assert hours == ["00", "23", "00", "23", "00", None]


def test_split_date_hour(spark):
    rows = [("2020-11-07 09:05:00",), ("2020/11/07",), ("2020-11-07 9",), (None,), ("",)]
    assert col_values(spark, rows, "t string", split_date("t")) == ["2020-11-07", "2020/11/07", "2020-11-07", None, ""]
    assert col_values(spark, rows, "t string", split_hour("t")) == ["09", "", "9", None, ""]


def test_mask_phone(spark):
    # The phone numbers are made up for the test.
    rows = [("13812345678",), ("123",), (None,), ("",)]
    assert col_values(spark, rows, "t string", mask_phone("t")) == ["*******5678", "*******", None, "*******"]


def test_age_uses_365_day_years(spark):
    rows = [("2000-01-01", "2019-12-28"), ("2000-01-01", "2000-01-01"), (None, "2019-12-28"), ("2020-01-02", "2020-01-01")]
    df = spark.createDataFrame(rows, "b string, a string")
    ages = [r[0] for r in df.select(age_years(F.to_date("b"), F.to_date("a"))).collect()]
    assert ages == [20, 0, None, -1]


def test_minute_key(spark):
    rows = [("mid_1", 120_000), ("mid_1", 119_999)]
    assert col_values(spark, rows, "m string, ts long", minute_key("m", "ts")) == ["mid_1-2", "mid_1-1"]


def test_string_length_counts_code_points(spark):
    rows = [(None,), ("123",), ("a😀",), (" \t",)]
    assert col_values(spark, rows, "t string", string_length("t")) == [0, 3, 2, 2]


def test_space_tokens(spark):
    rows = [("a  b  ",), ("   ",), ("",), (None,), (" x",), ("a\tb　c",)]
    got = col_values(spark, rows, "t string", space_tokens(F.col("t")))
    assert got == [["a", "", "b"], [], [], [], ["", "x"], ["a\tb　c"]]


def test_registered_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT add_name('x'), add_name(NULL), string_length('a😀'), string_length(NULL)").first()
    assert list(row) == ["Name:x", "Name:null", 2, 0]


def test_out_of_range_instants_give_null_dates(spark):
    rows = [(9_000_000_000_000_000_000,), (253_402_300_800_000,)]
    got = col_values(spark, rows, "ts long", date_of_epoch_ms("ts"))
    assert got[0] is None and got[1] == "+10000-01-01"

