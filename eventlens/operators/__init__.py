"""DataFrame operators.

* :mod:`~eventlens.operators.running` - hot-key-safe running folds in arrival order;
* :mod:`~eventlens.operators.topk` - running top-k and histogram snapshots;
* :mod:`~eventlens.operators.windows` - time, session, count and sliding-count windows;
* :mod:`~eventlens.operators.joins` - interval, window and history joins with salting, co-group;
* :mod:`~eventlens.operators.asof` - as-of join of facts with versioned values;
* :mod:`~eventlens.operators.lateness` - per-row watermarks and late rows;
* :mod:`~eventlens.operators.partitioning` - key-by, even rebalance and per-task maps;
* :mod:`~eventlens.operators.vwap` - volume-weighted average prices.
"""
