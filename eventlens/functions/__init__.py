"""Column expressions shared by the jobs: parsing, tokenizing and time."""

from eventlens.functions.parsing import (
    INT_TEXT,
    PRICE_TEXT,
    sensor_reading_fields,
    threshold_value,
    trade_fields,
)
from eventlens.functions.text import java_space_split
from eventlens.functions.time import epoch_seconds_to_ts, utc_day, window_start_seconds

__all__ = [
    "INT_TEXT",
    "PRICE_TEXT",
    "sensor_reading_fields",
    "threshold_value",
    "trade_fields",
    "java_space_split",
    "epoch_seconds_to_ts",
    "utc_day",
    "window_start_seconds",
]
