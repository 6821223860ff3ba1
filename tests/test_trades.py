import pytest
from pyspark.sql import functions as F

from eventlens.plans import trades as jobs
from eventlens.sources.feeds import split_trade_feed
from tests.oracle import assert_matches


CASES = [
    (jobs.trade_line_ingest, jobs.TRADE_LINE_INGEST_SQL),
    (jobs.trade_file_vwap, jobs.TRADE_FILE_VWAP_SQL),
    (jobs.trade_daily_vwap, jobs.TRADE_DAILY_VWAP_SQL),
    (jobs.trade_sliding_vwap, jobs.TRADE_SLIDING_VWAP_SQL),
    (jobs.trade_stream_vwap, jobs.TRADE_STREAM_VWAP_SQL),
    (jobs.trade_minute_bars, jobs.TRADE_MINUTE_BARS_SQL),
    (jobs.trade_vwap_corrections, jobs.TRADE_VWAP_CORRECTIONS_SQL),
    (jobs.trade_volume_profile, jobs.TRADE_VOLUME_PROFILE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trade_jobs_match_reference_sql(spark, sf_dir, job, sql):
    assert assert_matches(job(spark, sf_dir), sf_dir, sql) > 0


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def test_vwap_fixture(spark):
    lines = _lines(
        spark,
        [
            "A,20240614,093000,10.0,100",
            "B,20240614,093010,5.0,0",
            "A,20240614,093059,20.0,300",
            "A,20240614,093100,30.0,50",
            "A,20240615,093030,40.0,400",
        ],
    )
    result, rejects = jobs.file_vwap(lines)
    got = {(r.stock_code, r.window_start.strftime("%H:%M")): r.vwap for r in result.collect()}
    assert got == {("A", "09:30"): 28.75, ("A", "09:31"): 30.0, ("B", "09:30"): None}
    assert rejects.count() == 0
    dated = jobs.vwap(jobs.dated_trades(lines), "et", 60)
    by_day = {(r.window_start.strftime("%d %H:%M"), r.stock_code): r.vwap for r in dated.collect()}
    assert by_day[("14 09:30", "A")] == 17.5
    assert by_day[("15 09:30", "A")] == 40.0


def test_trade_rejects_and_strict_mode(spark):
    texts = [
        "stock_code,trade_date,trade_time,price,volume",
        "",
        "A,20240614,093000,10.0",
        "A,20240614,0930,10.0,1",
        "A,20240614,09:30:00,10.0,1",
        "A,20240614,093000,NaN,1",
        "A,20240614,093000,,1",
        "A,20240614,093000,10.0,100.5",
        "A,20240614,093000,10.0, 100",
        "A,20240614,093000,10.0,-100",
        "A,26-0302,093000,10.0,5,extra",
        "a,20240614,093000,1e2,7  ",
    ]
    good, rejects = split_trade_feed(_lines(spark, texts))
    assert sorted(r.line_id for r in good.collect()) == [9, 10]
    assert good.count() + rejects.count() == len(texts)
    dated, _ = split_trade_feed(_lines(spark, texts), require_date=True)
    assert [r.line_id for r in dated.collect()] == [9]
    strict, _ = split_trade_feed(_lines(spark, texts), strict=True)
    with pytest.raises(Exception):
        strict.collect()
