"""Row images from a database change feed.

A feed entry carries ``change_seq, change_ts, entry_type, db_name,
table_name, event_type`` and ``rows``: one inner list of ``(name, value)``
pairs per changed row (its after-image). Values are all text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ENTRY = "ROWDATA"


def row_images(changes: DataFrame, db: str, table: str, event_types: Sequence[str]) -> DataFrame:
    """One row per changed-row image of ``db.table`` with an event type in
    ``event_types``: ``change_seq, change_ts, event_type, row_index, image``.
    The entry filter is pushed down to the Parquet scan."""
    entries = changes.where((F.col("entry_type") == ROW_ENTRY) & (F.col("db_name") == db)
                            & (F.col("table_name") == table) & F.col("event_type").isin(*event_types))
    return entries.select("change_seq", "change_ts", "event_type",
                          F.posexplode("rows").alias("row_index", "image"))


def image_value(image: Column | str, name: str) -> Column:
    """The value of ``name`` in an image (the last one if repeated); null
    when the name is absent or its value is null."""
    img = F.col(image) if isinstance(image, str) else image
    return F.try_element_at(F.filter(img, lambda e: e["name"] == F.lit(name)), F.lit(-1))["value"]


def image_columns(images: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Spread an image into one string column per name."""
    return images.select(*keep, *[image_value("image", n).alias(n) for n in names])


def image_json(image: Column | str) -> Column:
    """An image as JSON object text mapping each name to its value (a JSON
    string, or null). A name repeated in one image keeps its last value."""
    img = F.col(image) if isinstance(image, str) else image
    last_only = F.filter(img, lambda e, i: ~F.exists(
        F.slice(img, i + 2, F.greatest(F.size(img), F.lit(1))), lambda x: x["name"] == e["name"]))
    return F.to_json(F.map_from_entries(last_only))


def is_decimal_text(text: Column) -> Column:
    """Whether text is a plain decimal number such as ``12``, ``-3.50``."""
    return text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
