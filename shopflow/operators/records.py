"""Parsing app-log topic records into typed rows, with a rejects side.

A record's ``value`` is JSON text. It is *valid* when it is an object whose
``mid`` is a non-empty JSON string and whose ``ts`` is a JSON integer or a
string of digits that fits a BIGINT (epoch milliseconds). Anything else --
truncated text, empty text, ``null``, arrays, a numeric ``mid``, a fractional
``ts`` -- is a reject.

The text is parsed once into a VARIANT value; field types are read from the
variant, so a quoted number and a JSON number can be told apart, and every
field is extracted natively without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import date_of_epoch_ms, hour_of_epoch_ms

# Fields of a start-up record, in record order.
STARTUP_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
# Fields of an event record, in record order.
EVENT_FIELDS = ("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")


# The parser ignores what follows a complete value. Text that is one element of an
# array and also one field of an object has nothing after it.
_ONE_VALUE = """CASE WHEN try_parse_json(concat('{"v":', value, '}')) IS NOT NULL AND try_parse_json(concat('[', value, ']')) IS NOT NULL
THEN try_parse_json(value) END"""


def field_text_sql(name: str) -> str:
    """SQL for a field of the JSON object in column ``value``, as text; null if there is none."""
    return f"try_variant_get({_ONE_VALUE}, '$.{name}', 'string')"


def _type_of(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def _text_of(path: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path}', 'string')")


def parse_log_records(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``valid``, one string column per field, ``ts``, ``log_date`` and
    ``log_hour`` (UTC) to raw topic rows. The raw columns are kept."""
    ts_type = _type_of("$.ts")
    ts_text = _text_of("$.ts")
    mid_ok = (_type_of("$.mid") == "STRING") & (_text_of("$.mid") != "")
    ts_ok = (ts_type == "BIGINT") | ((ts_type == "STRING") & ts_text.rlike(r"^[0-9]+\z"))
    ts = F.when(ts_ok, F.expr("try_cast(try_variant_get(_v, '$.ts', 'string') AS BIGINT)"))
    # As the only element of an exploded array the value is parsed once a record. As a plain
    # column, filters on the fields would parse it anew for each time they name one.
    parsed = raw.select("*", F.explode(F.array(F.expr(_ONE_VALUE))).alias("_v"))
    parsed = parsed.select(*raw.columns, *[_text_of(f"$.{f}").alias(f) for f in fields],
                           ts.alias("ts"), mid_ok.alias("_mid_ok"))
    valid = F.coalesce(F.col("_mid_ok") & F.col("ts").isNotNull(), F.lit(False))
    return (parsed.withColumn("valid", valid).drop("_mid_ok")
            .withColumn("ts", F.when(F.col("valid"), F.col("ts")))
            .withColumn("log_date", date_of_epoch_ms("ts"))
            .withColumn("log_hour", hour_of_epoch_ms("ts")))


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid"))


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid"))


def parse_json_text(value: Column) -> Column:
    """Top-level fields of a JSON object as a ``map<string,string>``: strings
    unquoted, numbers as written, JSON null as null."""
    return F.from_json(value, "map<string,string>")
