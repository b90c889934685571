"""Typed queries against a relational store, optionally with camelCase column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions.names import to_camel_case


def jdbc_query(spark: SparkSession, url: str, query: str, camel: bool = False,
               properties: dict[str, str] | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` through Spark's JDBC source and return typed rows.

    With ``partition_column`` and bounds the read is split into ``num_partitions`` range
    queries so a large table is fetched in parallel rather than by one task.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    else:
        reader = reader.option("query", query)
    df = reader.load()
    return to_camel_case(df) if camel else df


def sql_query(spark: SparkSession, query: str, camel: bool = False) -> DataFrame:
    """The same query interface over tables registered in the session catalog."""
    df = spark.sql(query)
    return to_camel_case(df) if camel else df
