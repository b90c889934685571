"""Plan checks: batch jobs stay inside the JVM, never build Cartesian products, and prune scans."""

import pytest

from shopflow.plans import batch

JOBS = ["dwd_log_split", "dwm_unique_visit", "dwm_user_jump_detail", "dwd_db_route", "dim_tables_build",
        "dwm_order_wide", "dwm_payment_wide", "late_log_rows", "dwd_db_route_live_rules",
        "display_exposure_daily", "order_payment_conversion"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(batch, name)(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plans {banned}"


def test_log_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(batch.dwm_unique_visit(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,line:string>" in text


def test_preceding_max_over_many_chunks_equals_one_pass(spark):
    from pyspark.sql import Window, functions as F
    from shopflow.operators import ordering
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"),
                                     ((F.col("id") * 7919) % 1013).alias("ts"))
    layout = ordering.chunk_layout(df, "seq", rows_per_chunk=400)
    assert layout.chunks >= 10
    chunked = ordering.preceding_max(df, "seq", "ts", layout, "m")
    direct = df.withColumn("m", F.max("ts").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(chunked.collect()) == sorted(direct.collect())
