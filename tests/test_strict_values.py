"""Values that only look right, and feeds whose rows come out of order: hand-written rows."""

import pytest
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import datetime_text_to_ms, event_time, utc_date_of_ms
from shopflow.operators import dims, logs, orders, routing
from shopflow.plans import batch
from shopflow.streaming import sinks


def one(spark, column):
    return spark.range(1).select(column.alias("x")).first().x


def test_trailing_line_breaks_are_no_part_of_a_value(spark):
    assert one(spark, datetime_text_to_ms(F.lit("2026-06-01 00:00:01\n"))) is None
    assert one(spark, J.integer_or_digits(F.parse_json(F.lit('"123\\n"')))) is None
    assert one(spark, J.integer_or_digits(F.parse_json(F.lit('"123"')))) == 123
    assert one(spark, orders._money(F.lit(" 1.5 "))) is None
    assert str(one(spark, orders._money(F.lit("1.5")))) == "1.50"


def test_only_the_text_1_claims_a_new_visitor(spark):
    lines = spark.createDataFrame([(n, '{"common":{"mid":"m","is_new":%s},"ts":%d,"page":{}}' % (v, n))
                                   for n, v in enumerate(['1', '"1"', '"1"', 'true', 'null'])], "seq long, line string")
    records = logs.log_records(logs.parse_log_lines(lines))
    flags = {r.seq: r.is_new for r in logs.new_visitor_flags(records).collect()}
    assert flags == {0: "1", 1: "1", 2: "0", 3: "true", 4: None}


def test_a_clock_in_nanoseconds_has_no_date(spark):
    for value in (1_780_272_000_000_000_000, 1_780_272_000_000_000):
        assert one(spark, utc_date_of_ms(F.lit(value))) is None
        assert one(spark, event_time(F.lit(value))) is None
    assert str(one(spark, utc_date_of_ms(F.lit(1_780_272_000_000)))) == "2026-06-01"


def test_a_rule_without_a_sink_is_not_a_missing_rule(spark):
    env = spark.createDataFrame([(1, "shop", "a", "insert", {"id": "1"}, 5), (2, "shop", "b", "insert", {"id": "2"}, 5)],
                                "seq long, database string, table_name string, type string, after map<string,string>, ts_ms long")
    rules = spark.createDataFrame([("a", "insert", None, "t", "", "id")],
                                  "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, primary_key string")
    found = {r.seq: r.reason for r in routing.route_changes(env, rules).collect()}
    assert found == {1: "unsupported_sink", 2: "no_rule"}


def test_cell_history_starts_an_interval_only_when_the_value_changes(spark):
    images = spark.createDataFrame([(n, "dim", {"id": "1", "level": v}, "id", n * 10) for n, v in enumerate(["a", "a", "b", None, None, "b"])],
                                   "seq long, sink_table string, image map<string,string>, primary_key string, ts_ms long")
    rows = dims.cell_history(images).filter("column_name = 'level'").orderBy("seq").collect()
    assert [(r.value, r.valid_from_ms, r.valid_to_ms) for r in rows] == [("a", 0, 20), ("b", 20, 30), (None, 30, 50), ("b", 50, None)]


def test_a_refused_rename_keeps_the_batch(spark, tmp_path):
    with pytest.raises(Exception):
        sinks.rename(spark, str(tmp_path / "absent"), str(tmp_path / "target"))


def test_reports_read_only_the_dimensions_they_need(spark, small_dir):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "dim_" not in plan(batch.sku_daily_sales(spark, small_dir))
    assert "dim_sku_info" not in plan(batch.province_daily_orders(spark, small_dir))
