"""Estimates against exact answers, and the topic, table and console writers."""

import collections
import math
import uuid

from pyspark.sql import functions as F

from shopflow.operators import dims, logs, routing
from shopflow.plans import batch
from shopflow.session import job_dir
from shopflow.streaming.sinks import debug_print


def test_daily_device_estimates_within_five_percent(spark, odd_dir):
    recs = batch.log_records(spark, odd_dir)
    exact = {r.event_date: r.n for r in recs.groupBy("event_date").agg(F.countDistinct("mid").alias("n")).collect()}
    est = {r.event_date: r.devices_estimate for r in batch.approx_daily_unique_visitors(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_amount_quantiles_within_one_percent_of_rank(spark, odd_dir):
    amounts = collections.defaultdict(list)
    for r in batch.valid_orders(spark, odd_dir).filter("total_amount IS NOT NULL").collect():
        amounts[r.province_id].append(r.total_amount)
    for row in batch.approx_order_amount_quantiles(spark, odd_dir).collect():
        values = sorted(amounts[row.province_id])
        n = len(values)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert got in values
            # some rank of the value (ties in its favour) lies within 1% of n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_displayed_items_thresholds(spark, odd_dir):
    shown = logs.display_rows(batch.log_records(spark, odd_dir)).filter("item IS NOT NULL")
    counts = collections.Counter((r.event_date, r.item) for r in shown.collect())
    per_day = collections.Counter()
    for (day, _), c in counts.items():
        per_day[day] += c
    listed = {(r.event_date, r.item): r.displays_estimate
              for r in batch.approx_top_displayed_items(spark, odd_dir).collect()}
    for key, c in counts.items():
        n = per_day[key[0]]
        if c >= 0.01 * n:
            assert key in listed
        if c < 0.005 * n:
            assert key not in listed
        if key in listed:
            assert abs(listed[key] - c) <= 0.005 * n


def test_dimension_tables_created_from_rules(spark, small_dir):
    rules = batch.live_rules(spark, small_dir)
    root = job_dir(spark, "dimtables-" + uuid.uuid4().hex[:6])
    schemas = routing.dim_schemas(rules)
    dims.create_dim_tables(spark, schemas, routing.dim_table_properties(rules), root)
    for row in schemas.select("sink_table").distinct().collect():
        assert spark.catalog.tableExists(row.sink_table)
        cols = {f.name for f in spark.table(row.sink_table).schema.fields}
        want = {r.column_name for r in schemas.filter(F.col("sink_table") == row.sink_table).collect()}
        assert cols == want
        assert all(f.dataType.simpleString() == "string" for f in spark.table(row.sink_table).schema.fields)


def test_debug_print_runs_a_console_query(spark):
    stream = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    q = debug_print(stream, "rate_debug")
    try:
        q.processAllAvailable()
        assert q.name == "rate_debug"
    finally:
        q.stop()
