"""Column expressions and frame helpers shared by the corpus operators.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it.

    Spark may copy the expression of a column into the places that mention it.
    Inside a higher-order function that would compute it again for every
    element; the variable of a lambda cannot be replaced that way.
    """
    return F.get(F.transform(F.array(value), use), 0)


def nested(df: DataFrame, **own: Column) -> DataFrame:
    """``df`` with each row packed into the struct ``row``, beside ``own`` columns.

    Operators work on their own columns only, so no input column can clash
    with them.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(k) for k, c in own.items()])


def unnested(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """Undo ``nested``: the input's ``columns``, then ``results``, which replace columns of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in results]
    return df.select(*kept, *[c.alias(k) for k, c in results.items()])


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values known when the job is planned, such as its parameters."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def ranked(df: DataFrame, group: str, order: str, ties: list[str], rows: int, bucket_rows: int = 50_000) -> DataFrame:
    """Add ``rank``: the position, from 0, of each row within its ``group`` by the 64-bit hash ``order``.

    No task sorts a whole group.  The hash range is cut into buckets of about
    ``bucket_rows`` rows (``rows`` is the size of the largest group), the
    buckets are counted with a map-side aggregate, and each row adds its place
    in its bucket to the number of rows in the buckets before.  ``group`` must
    not be null.  Rows equal in ``order`` and ``ties`` are interchangeable.
    """
    bits = max(0, (max(rows, 1) // bucket_rows)).bit_length()
    bucket = F.shiftrightunsigned(F.col(order), 64 - bits) if bits else F.lit(0).cast("long")
    df = df.withColumn("_bucket", bucket)
    before = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_bucket")
        .count()
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(W.partitionBy(group, "_bucket").orderBy(order, *ties)) - 1
    return (
        df.join(offsets, [group, "_bucket"])
        .withColumn("rank", F.col("_before") + place)
        .drop("_bucket", "_before")
    )
