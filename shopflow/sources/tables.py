"""Reading the raw input tables of the warehouse.

Inputs are Parquet: the behaviour-log topic ``app_log`` (seq, arrived_at, line), the shop
change feed ``db_changes``, its initial read ``db_snapshot`` and the routing-rule feed
``rule_changes`` (seq, topic, op, ts_ms, before, after).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TABLE = "app_log"
CHANGES_TABLE = "db_changes"
SNAPSHOT_TABLE = "db_snapshot"
RULES_TABLE = "rule_changes"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has cores.

    JSON parsing is CPU-bound; a small file stored as one row group would otherwise be
    parsed by a single task.  Large inputs already have more splits than cores and are
    left alone, so no shuffle is added where the data is big.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log topic as (seq, arrived_at, line); text is returned exactly as stored."""
    return spread(read_table(spark, base_dir, LOG_TABLE).select("seq", "arrived_at", "line"))


def read_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows followed by later changes: one frame in the change-record shape."""
    cols = ["seq", "topic", "op", "ts_ms", "before", "after"]
    snapshot = read_table(spark, base_dir, SNAPSHOT_TABLE).select(*cols)
    # no spread here: every change job de-duplicates by a shuffle before it parses
    changes = read_table(spark, base_dir, CHANGES_TABLE).select(*cols)
    return snapshot.unionByName(changes)


def read_rule_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["seq", "topic", "op", "ts_ms", "before", "after"]
    return read_table(spark, base_dir, RULES_TABLE).select(*cols)
