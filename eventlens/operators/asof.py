"""As-of join: the version of a changing value that is in force at each row's time.

Spark has no as-of join, and a range join without an equal key would compare
every row with every version.  Here each version becomes the range of seconds
in which it is in force, and the span of all changes is cut into buckets of
equal width.  A range is repeated for each bucket that it touches, so rows and
ranges join on the bucket and only then compare times.  Ranges that follow each
other have at most one row more for each bucket, and the facts are not sorted.  Spark
broadcasts the ranges while they are small and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000


def whole_seconds(time: Column) -> Column:
    """The first whole epoch second at or after a TIMESTAMP."""
    us = F.unix_micros(time)
    part = F.pmod(us, F.lit(1_000_000))
    return F.round((us - part) / 1_000_000).cast("bigint") + F.when(part > 0, 1).otherwise(0)


def join_ranges(facts: DataFrame, time_s: str, ranges: DataFrame, also: Column | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Left join of ``facts`` with the ``ranges`` that hold their ``time_s`` (epoch seconds).

    ``ranges`` has ``from_s``, ``to_s`` (exclusive; NULL has no end) and the
    columns to add.  ``also`` may restrict the match further; a fact has one row
    for each match.  Any BIGINT is a valid time.
    """
    added = [c for c in ranges.columns if c not in ("from_s", "to_s")]
    low, high = ranges.agg(F.min("from_s"), F.max("from_s")).first()
    if low is None:
        return facts.select("*", *[F.lit(None).cast(ranges.schema[c].dataType).alias(c) for c in added])
    width = (high - low) // buckets + 1

    def bucket(time: Column) -> Column:
        # Before the first change nothing is in force, and after the last one nothing changes.
        inside = F.least(F.greatest(time, F.lit(low)), F.lit(high))
        return F.floor((inside - low) / width).cast("bigint")

    last = F.coalesce(F.col("to_s") - 1, F.lit(high))
    spread = ranges.withColumn("_range_bucket", F.explode(F.sequence(bucket(F.col("from_s")), bucket(last))))
    time = F.col(time_s)
    match = (F.col("_bucket") == F.col("_range_bucket")) & (time >= F.col("from_s"))
    match = match & (F.col("to_s").isNull() | (time < F.col("to_s")))
    joined = facts.withColumn("_bucket", bucket(time)).join(spread, match if also is None else match & also, "left")
    return joined.select(*facts.columns, *added)


def as_of_value(
    facts: DataFrame,
    fact_time_s: str,
    versions: DataFrame,
    version_time: str,
    version_id: str,
    value: str,
    out: str = "value_in_force",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add ``out`` to every fact: ``value`` of the version with the greatest
    ``(version_time, version_id)`` whose time is at or before the fact's
    ``fact_time_s`` (epoch seconds); NULL before the first version.

    ``version_time`` is a TIMESTAMP; a fractional time applies from the next
    whole second, since fact times are whole seconds, while the latest
    version is chosen by the exact time.  The versions are ordered in one task,
    so they should be changes to a setting rather than events.
    """
    ranges = versions.select(version_time, version_id, F.col(value).alias(out), whole_seconds(F.col(version_time)).alias("from_s"))
    following = F.lead("from_s").over(Window.orderBy(version_time, version_id))
    ranges = ranges.select("from_s", following.alias("to_s"), out).where("to_s is null or to_s > from_s")
    return join_ranges(facts, fact_time_s, ranges, buckets=buckets)
