"""Locating and reading the landing tables (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``name.parquet``, or the folder ``name``.

    The file system that Spark reads from is asked, never the local disk.
    """
    single = f"{base_dir.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(single)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return single
    return f"{base_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(spark, base_dir, name))
