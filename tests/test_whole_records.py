"""Records with all their fields, facts that cannot be typed, and reports with answers worked out by hand."""

import json
from datetime import date

from pyspark.sql import functions as F

from shopflow.operators import cdc, logs, orders, reports


def test_records_keep_every_field(spark):
    # made-up log lines
    lines = [{"common": {"mid": "a", "is_new": "1", "ba": "X"}, "ts": 5, "page": {"page_id": "home", "odd field": 1.0},
              "actions": [{"id": "fav"}], "err": {"code": 7}, "displays": [{"item": "9", "page_id": "wrong", "new": True}, 3]},
             {"common": {"mid": "a", "is_new": "1"}, "ts": 6, "start": {"entry": "icon"}}]
    df = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(lines)], "seq long, line string")
    rows = {(r.stream, r.seq, r.display_index): r for r in logs.whole_records(logs.log_records(logs.parse_log_lines(df))).collect()}
    assert set(rows) == {("page", 0, None), ("display", 0, 0), ("display", 0, 1), ("start", 1, None)}
    page, start = rows["page", 0, None], rows["start", 1, None]
    assert page.common == {"mid": "a", "is_new": "1", "ba": "X"} and start.common == {"mid": "a", "is_new": "0"}
    assert page.page == {"page_id": "home", "odd field": "1.0"} and page.err == {"code": "7"}
    assert page.actions == [{"id": "fav"}] and page.display is None and start.start == {"entry": "icon"}
    assert rows["display", 0, 0].display == {"item": "9", "new": "true", "page_id": "home"}
    assert rows["display", 0, 1].display == {"page_id": "home"} and rows["display", 0, 1].common is None


def test_each_fact_is_typed_or_in_quarantine(spark):
    good = {"id": 1, "user_id": "2", "total_amount": 33.0, "create_time": "2026-06-01 10:00:00"}
    images = [good, good | {"id": "33.0"}, good | {"user_id": "x", "total_amount": 1.234}, {"id": None}, good | {"province_id": None}]
    raw = spark.createDataFrame([(i, "s.shop.order_info", "c", 1, None, json.dumps(x)) for i, x in enumerate(images)],
                                "seq long, topic string, op string, ts_ms long, before string, after string")
    env = cdc.envelopes(cdc.classify_changes(raw), F.col("after").alias("after_text"))
    dirty = {r.seq: (r.bad_fields, r.after) for r in orders.dirty_facts(env).collect()}
    assert {k: v[0] for k, v in dirty.items()} == {1: ["id"], 2: ["total_amount", "user_id"], 3: ["create_time", "id"]}
    assert dirty[2][1] == json.dumps(images[2])
    assert {r.seq for r in orders.valid_facts(orders.parse_orders(env)).collect()} == {0, 4}


def test_status_updates_need_an_id_and_a_real_time(spark):
    rows = [(1, {"order_status": "1001"}, {"id": "5", "order_status": "1002", "operate_time": "1970-01-01 00:00:01"}),
            (2, {}, {"id": "5", "operate_time": "soon"}), (3, {}, {"order_status": "1"}), (4, {}, {"id": "6"})]
    env = spark.createDataFrame([(s, "order_info", "update", b, a) for s, b, a in rows],
                                "seq long, table_name string, type string, before map<string,string>, after map<string,string>")
    found = sorted(map(tuple, orders.status_updates(env).collect()))
    assert found == [(1, 5, "1001", "1002", "1970-01-01 00:00:01", 1000), (4, 6, None, None, None, None)]


def test_page_dwell_has_exact_medians(spark):
    day = date(2026, 6, 1)
    pages = spark.createDataFrame([(day, "a", 1), (day, "a", 1), (day, "a", 4), (day, "a", 10), (day, "a", None), (day, None, None)],
                                  "event_date date, page_id string, during_ms long")
    found = {r.page_id: tuple(r)[2:] for r in reports.page_dwell_daily(pages).collect()}
    assert found == {"a": (5, 4, 4.0, 2.5), None: (1, 0, None, None)}


def test_retention_counts_devices_of_their_first_day(spark):
    d = lambda n: date(2026, 6, n)
    visits = spark.createDataFrame([("a", d(1)), ("a", d(3)), ("b", d(1)), ("c", d(3)), ("d", None)], "mid string, visit_date date")
    found = sorted(map(tuple, reports.visitor_retention_daily(visits).collect()))
    assert found == [(d(1), 0, 2, 2, 1.0), (d(1), 2, 1, 2, 0.5), (d(3), 0, 1, 1, 1.0)]
