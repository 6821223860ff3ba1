"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spark_normal(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(t, T.DateType):
            c = F.unix_date(c)
        elif isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    return con


def duck_rows(base_dir: str, sql: str, columns: list[str]):
    con = duck_connection(base_dir)
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns, f"column names differ: {names} vs {columns}"
    exprs = []
    for name, typ in zip(names, rel.types):
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{name}")')
        elif t == "DATE":
            exprs.append(f'datediff(\'day\', DATE \'1970-01-01\', "{name}")')
        elif t.startswith("STRUCT") and t.endswith("[]"):
            exprs.append(f'to_json("{name}")::VARCHAR')
        else:
            exprs.append(f'"{name}"')
    con.execute("CREATE TEMP VIEW __r AS " + sql)
    return con.sql("SELECT " + ", ".join(exprs) + " FROM __r").fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_matches(df: DataFrame, base_dir: str, sql: str, rel_tol: float = 1e-9):
    columns = df.columns
    expected = duck_rows(base_dir, sql, columns)
    got = [tuple(r) for r in _spark_normal(df).collect()]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} duckdb {len(expected)}"
    a = sorted((_norm(r) for r in got), key=_key)
    b = sorted((_norm(r) for r in expected), key=_key)
    for x, y in zip(a, b):
        if x != y:
            assert len(x) == len(y)
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
                else:
                    assert u == v, (x, y)
    return len(got)
