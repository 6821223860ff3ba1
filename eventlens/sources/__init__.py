"""Reading landing tables and feeds, and writing sinks.

* :mod:`~eventlens.sources.tables` - landing tables;
* :mod:`~eventlens.sources.feeds` - typed readings, trades and thresholds with rejects;
* :mod:`~eventlens.sources.textfiles` - text files written per group and read back with line numbers;
* :mod:`~eventlens.sources.topic` - message topics (Kafka) and record encoding;
* :mod:`~eventlens.sources.generator` - generated rows;
* :mod:`~eventlens.sources.storage` - shared checkpoint storage and written intermediate tables.
"""

from eventlens.sources.feeds import (
    sensor_readings,
    split_sensor_feed,
    split_threshold_feed,
    split_trade_feed,
    threshold_changes,
    trades,
)
from eventlens.sources.tables import read_table

__all__ = [
    "read_table",
    "sensor_readings",
    "split_sensor_feed",
    "split_threshold_feed",
    "split_trade_feed",
    "threshold_changes",
    "trades",
]
