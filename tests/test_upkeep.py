"""Repairs, packing and the order board against plain computations over all rows."""

from pyspark.sql import functions as F

from compare import spark_rows
from shopflow.operators import orders, visits
from shopflow.plans import batch, upkeep
from shopflow.session import job_dir
from shopflow.sources.tables import read_log
from shopflow.sources import archive
from shopflow.sources.versions import Tables


def test_repaired_bounces_equal_the_batch_job(spark, small_dir):
    pages = batch.marked_pages(spark, small_dir).filter("has_page").withColumn("is_entry", F.coalesce("last_page_id", F.lit("")) == "")
    live = {r.seq: r.reason for r in visits.bounces(pages.filter("NOT late")).collect()}
    mended = {r.seq: r.reason for r in batch.dwm_user_jump_detail(spark, small_dir).collect()}
    found = {r.seq: (r.old_reason, r.new_reason) for r in upkeep.dwm_user_jump_repair(spark, small_dir).collect()}
    assert found == {seq: (live.get(seq), mended.get(seq)) for seq in live.keys() | mended.keys() if live.get(seq) != mended.get(seq)}
    assert found and pages.filter("late").count() > 0


def test_packing_keeps_every_line_once(spark, odd_dir):
    tables, lines = Tables(spark, job_dir(spark, "archive-test")), read_log(spark, odd_dir)
    archive.append_archive(tables, lines.filter("seq % 2 = 0"))
    archive.pack_archive(tables, file_bytes=20_000)
    archive.append_archive(tables, lines.filter("seq % 2 = 1"))
    want = spark_rows(batch.raw_log_archive(spark, odd_dir))
    assert spark_rows(tables.read(archive.ARCHIVE)) == want
    archive.pack_archive(tables, file_bytes=20_000)
    assert spark_rows(tables.read(archive.ARCHIVE)) == want
    version = tables.publish()
    archive.pack_archive(tables)
    assert tables.publish() == version
    days = (tables.read(archive.ARCHIVE).withColumn("file", F.input_file_name()).groupBy("arrival_date")
            .agg(F.sum(F.octet_length("line")).alias("size"), F.count_distinct("file").alias("files")).collect())
    assert all(1 <= day.files <= 1 + (day.size or 0) // 20_000 for day in days) and len(days) > 5
