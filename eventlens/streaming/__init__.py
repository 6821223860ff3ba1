"""Structured Streaming forms of the jobs.

* :mod:`eventlens.streaming.runner` - exactly-once incremental runner
  (``foreachBatch`` with carried state and attempt folders);
* :mod:`eventlens.streaming.jobs` - the stream jobs over folders of landing files;
* :mod:`eventlens.streaming.timers` - event-time timer alerts with
  ``transformWithStateInPandas``;
* :mod:`eventlens.streaming.watermarks` - event time and watermark helpers;
* :mod:`eventlens.streaming.over_tables` - the stream jobs run over the landing tables.
"""
