"""Generated rows from a zero-based index: ``"Number: " + i`` for i < n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def number_text(index: Column) -> Column:
    """The generated text for an index."""
    return F.concat(F.lit("Number: "), index.cast("string"))


def generated_lines(spark: SparkSession, n: int) -> DataFrame:
    """``n`` rows ``value = "Number: i"`` for i = 0 .. n-1, generated in parallel."""
    return spark.range(n).select(F.col("id").alias("index"), number_text(F.col("id")).alias("value"))


def generated_line_stream(spark: SparkSession, n: int, rows_per_second: int = 1) -> DataFrame:
    """A rate-limited stream of the same rows: Spark's ``rate`` source numbers
    rows from 0 at ``rows_per_second``; rows from index ``n`` on are dropped."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.where(F.col("value") < n).select(
        F.col("value").alias("index"), number_text(F.col("value")).alias("value")
    )
