"""Column expressions (``Column -> Column``) and SQL-callable functions."""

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

__all__ = [
    "age_years",
    "date_of_epoch_ms",
    "hour_of_epoch_ms",
    "mask_phone",
    "minute_key",
    "split_date",
    "split_hour",
    "string_length",
]
