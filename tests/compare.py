"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("app_log", "db_snapshot", "db_changes", "rule_changes")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.timestamp()
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, collections.Counter(tuple(normalize(v) for v in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs expected {cols}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:show]
    extra = list((got - expected).elements())[:show]
    return (f"rows differ: spark {sum(got.values())} vs expected {sum(expected.values())}; "
            f"missing {missing}; unexpected {extra}")
