"""Jobs that mend or tidy what live jobs have published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.logs import is_entry
from shopflow.plans import batch
from shopflow.plans.daily import day_part, load_bounces, unknown_rows
from shopflow.session import job_dir
from shopflow.sources import archive
from shopflow.sources.tables import read_log
from shopflow.sources.versions import Tables

BOUNCES = "dwm_user_jump_detail"


def add_pages(tables: Tables, pages: DataFrame, late: bool = False) -> None:
    """Bring page records into the page table and correct the bounces that they decide.

    Only the minutes of a device that a new page falls in, or follows, are looked at again; pages that are
    there already change nothing.  ``late`` pages are also kept in an output of their own.
    """
    pages = tables.write("dwd_page", unknown_rows(tables, "dwd_page", pages.withColumn("part", day_part("ts"))))
    if late:
        tables.write("late_page", pages.withColumn("part", day_part("ts")))
    load_bounces(tables, pages.filter("has_page").withColumn("is_entry", is_entry(F.col("last_page_id"))))


def dwm_user_jump_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounces that change once the pages that the live job may have missed are in, with their reasons before and after."""
    root = job_dir(spark, "bounce-repair")
    live = Tables(spark, root)
    pages = live.write("marked_page", batch.marked_pages(spark, base_dir).withColumn("part", F.lit("all")))
    add_pages(live, pages.filter("NOT late").drop("late"))
    live.publish()
    mended = Tables(spark, root)
    add_pages(mended, pages.filter("late").drop("late"), late=True)
    mended.publish()
    # days without a late page share their folders and are not compared
    old = live.only_here(BOUNCES, mended).withColumnRenamed("reason", "old_reason")
    new = mended.only_here(BOUNCES, live).withColumnRenamed("reason", "new_reason")
    rows = old.unionByName(new, allowMissingColumns=True)
    page = [F.first(c, ignorenulls=True).alias(c) for c in ("mid", "ts", "page_id")]
    return (rows.groupBy("seq").agg(*page, F.max("old_reason").alias("old_reason"), F.max("new_reason").alias("new_reason"))
            .filter(~F.col("old_reason").eqNullSafe(F.col("new_reason"))))


def raw_log_archive_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the log in hourly files, pack every day, and report the days as a reader finds them."""
    tables = Tables(spark, job_dir(spark, "log-archive"))
    archive.append_archive(tables, read_log(spark, base_dir))
    tables.publish()
    archive.pack_archive(tables)
    tables.publish()
    return (tables.read(archive.ARCHIVE).withColumn("file", F.input_file_name()).groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("long").alias("text_bytes"),
                 F.count_distinct("file").alias("files")))
