"""eventlens: keyed event analytics on Spark tables and streams.

The library turns raw landing tables (sensor feed lines, trade tick lines,
text lines, threshold changes and two keyed mark streams) into typed
readings and then into word counts, running aggregates, time and count
windows, joins, alerts and volume-weighted prices.  Every job is a plain
function from DataFrames to DataFrames, so Catalyst plans the work and the
same code serves small local runs and large clusters.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
