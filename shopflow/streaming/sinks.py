"""Exactly-once folder sinks for ``foreachBatch``.

Spark replays a micro-batch after a failure with the same ``batch_id`` and the same input.
Each batch is written to a private staging folder and then renamed to its final
``batch_id=N`` folder; a batch whose final folder already exists is skipped.  Renames are
atomic on HDFS and local disks, so a reader never sees part of a batch and a replay never
writes a batch twice.  Folders starting with ``_`` are hidden from Spark's readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions.time import event_time


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder into place; a file system that refuses raises, and the source stays."""
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    fs.mkdirs(q.getParent())
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this writer created in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_batch_once(df: DataFrame, out_dir: str, batch_id: int,
                     partition_by: str | None = None) -> bool:
    """Publish one micro-batch under ``out_dir``; returns False if it was already committed.

    Without ``partition_by`` the batch lands in ``out_dir/batch_id=N``.  With it, each value
    gets ``out_dir/<col>=<value>/batch_id=N``, committed one value at a time, so a replay
    after a crash between two values finishes the missing ones only.
    """
    spark = df.sparkSession
    if partition_by is None:
        final = f"{out_dir}/batch_id={batch_id}"
        if exists(spark, final):
            return False
        staging = f"{out_dir}/_staging/{batch_id}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        rename(spark, staging, final)
        return True
    staging = f"{out_dir}/_staging/{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(staging)
    wrote = False
    for part in list_dirs(spark, staging):
        final = f"{out_dir}/{part}/batch_id={batch_id}"
        if not exists(spark, final):
            rename(spark, f"{staging}/{part}", final)
            wrote = True
    remove_own(spark, staging)
    return wrote


def read_published(spark: SparkSession, out_dir: str, schema=None) -> DataFrame:
    """Everything committed under a sink folder (with its ``batch_id`` partition column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


def debug_print(df: DataFrame, label: str, truncate: bool = False):
    """Print a labelled stream to the console; returns the started query."""
    return (df.writeStream.format("console").queryName(label).option("truncate", str(truncate).lower())
            .outputMode("append").start())


def with_event_time(df: DataFrame, ms_col: str, delay: str, name: str = "event_time") -> DataFrame:
    """Event time from an epoch-millisecond column with a bounded-disorder watermark."""
    from pyspark.sql import functions as F
    return df.withColumn(name, event_time(F.col(ms_col))).withWatermark(name, delay)
