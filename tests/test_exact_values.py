"""Rows with extreme or look-alike values, in tables written for the test."""

import json

import pytest

from shopflow.plans import batch

BIGGEST = 2**63 - 1
DAY = 1_780_272_000_000


def page(ts, mid="m", during=None, last=None):
    return json.dumps({"common": {"mid": mid}, "page": {"page_id": "p", "during_ms": during, "last_page_id": last}, "ts": ts})


@pytest.fixture
def folder(spark, tmp_path):
    def write(lines=(), changes=()):
        log = [(n, line) for n, line in enumerate(lines)]
        spark.createDataFrame(log, "seq long, line string").selectExpr("seq", "timestamp'2026-06-01' AS arrived_at", "line").write.parquet(
            str(tmp_path / "app_log.parquet"))
        schema = "seq long, topic string, op string, ts_ms long, before string, after string"
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / "db_snapshot.parquet"))
        spark.createDataFrame([(n, f"s.shop.{table}", "c", DAY, None, after) for n, (table, after) in enumerate(changes)], schema).write.parquet(
            str(tmp_path / "db_changes.parquet"))
        return str(tmp_path)
    return write


def test_lag_between_the_ends_of_time(spark, folder):
    rows = batch.late_log_rows(spark, folder([page(BIGGEST), page(0)])).collect()
    assert [(r.seq, r.lag_ms, r.late_2d) for r in rows] == [(1, BIGGEST, True)]
    # a negative time is no string of digits but a valid JSON integer


def test_lag_beyond_a_bigint_is_the_largest_one(spark, folder):
    rows = batch.late_log_rows(spark, folder([page(BIGGEST), page(-5)])).collect()
    assert [(r.seq, r.lag_ms) for r in rows] == [(1, BIGGEST)]


def test_times_that_add_up_to_more_than_a_bigint(spark, folder):
    stats = batch.dws_visitor_stats(spark, folder([page(DAY, during=BIGGEST), page(DAY, "n", BIGGEST), page(DAY + 3_600_000, during=5)])).collect()
    assert sorted((r.page_views, r.during_ms or 0) for r in stats) == [(1, 5), (2, 0)]


def test_bounces_without_a_date(spark, folder):
    rate = batch.daily_bounce_rate(spark, folder([page(BIGGEST // 2)])).collect()
    assert [(r.event_date, r.entries, r.timed_out, r.bounce_rate) for r in rate] == [(None, 1, 1, 1.0)]


def test_only_integers_and_digits_are_ids(spark, folder):
    made = '{"id": %s, "user_id": %s, "total_amount": 100.0, "create_time": "2026-06-01 10:00:00", "note": "\\"id\\": 3.5"}'
    values = [("1", "2"), ("33.0", "2"), ('"-5"', "2"), ("-5", "2"), ('"7"', "2"), ("8", "2.0"), ("9", '"-2"'), ("1e3", "2")]
    tables = folder(changes=[("order_info", made % value) for value in values])
    assert sorted(r.id for r in batch.order_info_parse(spark, tables).collect()) == [-5, 1, 7]
    dirty = {r.seq: r.bad_fields for r in batch.fact_parse_quarantine(spark, tables).collect()}
    assert dirty == {1: ["id"], 2: ["id"], 5: ["user_id"], 6: ["user_id"], 7: ["id"]}


def test_an_image_is_made_into_a_map_once(spark, small_dir):
    plan = batch.valid_orders(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapType") == 1
