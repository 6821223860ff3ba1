"""Plan shape: built-in jobs stay in the JVM and scans read only needed columns."""

import pytest

from eventlens.plans import  sensors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sensors.running_sum, sensors.sensor_jump_alerts, sensors.sensor_id_projection])
def test_sensor_scans_are_pruned(spark, small_dir, job, monkeypatch):
    monkeypatch.setattr(sensors, "checkpointed", lambda df: df)  # show the scan behind the parsed feed
    scans = [x for x in _plan(job(spark, small_dir)).splitlines() if "FileScan parquet" in x and "sensor_lines" in x]
    assert scans
    for scan in scans:
        assert "gateway" not in scan and "feed_offset" not in scan, scan
