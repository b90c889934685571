"""Hand-built change records: envelopes, rule lifecycle, routing, upserts and order facts."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.operators import cdc, dims, orders, routing

T = 1_780_000_000_000


def changes(spark, rows):
    data = [(seq, topic, op, ts, None if b is None else (b if isinstance(b, str) else json.dumps(b)),
             None if a is None else (a if isinstance(a, str) else json.dumps(a)))
            for seq, topic, op, ts, b, a in rows]
    return spark.createDataFrame(data, "seq bigint, topic string, op string, ts_ms bigint, before string, after string")


def test_envelope_types_images_and_quarantine(spark):
    raw = changes(spark, [
        (1, "s.shop.t", "c", T, None, {"id": 1, "x": 1.50, "n": None, "s": "O'Neil"}),
        (2, "s.shop.t", "r", T, None, {"id": 2}),
        (3, "s.shop.t", "U", T, {"id": 1}, {"id": 1, "x": 2}),
        (4, "s.shop.t", "d", T, {"id": 2}, None),
        (4, "s.shop.t", "d", T, {"id": 2}, None),
        (5, "shop.t", "c", T, None, {"id": 3}),
        (6, "s..t", "c", T, None, {"id": 3}),
        (7, "s.shop.t", "x", T, None, {"id": 3}),
        (8, "s.shop.t", None, T, None, {"id": 3}),
        (9, "s.shop.t", "c", T, None, '{"id": 3'),
        (10, "s.shop.t", "c", T, None, "[1]"),
        (11, "s.shop.t", "u", T, None, None)])
    classified = cdc.classify_changes(raw)
    bad = {r.seq: r.reason for r in cdc.change_quarantine(classified).collect()}
    assert bad == {5: "bad_topic", 6: "bad_topic", 7: "bad_op", 8: "bad_op", 9: "bad_image", 10: "bad_image"}
    env = {r.seq: r for r in cdc.envelopes(classified).collect()}
    assert sorted(env) == [1, 2, 3, 4, 11]
    assert [env[s].type for s in (1, 2, 3, 4, 11)] == ["insert", "insert", "update", "delete", "update"]
    assert env[1].after == {"id": "1", "x": "1.5", "n": None, "s": "O'Neil"}
    assert env[1].before == {} and env[4].after == {} and env[11].before == {}


def rule(st, ot, sink_type, sink_table, cols="", pk=None):
    return {"source_table": st, "operate_type": ot, "sink_type": sink_type, "sink_table": sink_table,
            "sink_columns": cols, "primary_key": pk, "sink_extend": None}


def test_rule_lifecycle_and_routing(spark):
    topic = "s.cfg.table_process"
    rules_raw = changes(spark, [
        (1, topic, "c", T, None, rule("user", "insert", "hbase", "dim_user", "id,name")),
        (2, topic, "c", T, None, rule("orders", "insert", "kafka", "dwd_orders")),
        (3, topic, "c", T, None, rule("comments", "insert", "clickhouse", "dwd_comments")),
        (4, topic, "u", T + 10, rule("user", "insert", "hbase", "dim_user", "id,name"),
         rule("user", "insert", "hbase", "dim_user", "id,name,phone", "")),
        (5, topic, "c", T, None, rule("gone", "insert", "kafka", "dwd_gone")),
        (6, topic, "d", T + 20, rule("gone", "insert", "kafka", "dwd_gone"), None),
        (7, topic, "c", T, None, rule("moved", "insert", "kafka", "dwd_moved")),
        (8, topic, "u", T + 30, rule("moved", "insert", "kafka", "dwd_moved"),
         rule("moved", "update", "kafka", "dwd_moved"))])
    rule_env = cdc.change_envelopes(rules_raw)
    live = {(r.source_table, r.operate_type): r for r in routing.latest_rules(rule_env).collect()}
    assert sorted(live) == [("comments", "insert"), ("moved", "update"), ("orders", "insert"), ("user", "insert")]
    assert live[("user", "insert")].sink_columns == "id,name,phone"
    assert live[("user", "insert")].primary_key == "id"
    data = changes(spark, [
        (100, "s.shop.user", "c", T + 40, None, {"id": 1, "name": "A", "phone": "1", "extra": "x"}),
        (101, "s.shop.orders", "c", T + 40, None, {"id": 9, "amount": 3}),
        (102, "s.shop.comments", "c", T + 40, None, {"id": 5}),
        (103, "s.shop.cart", "c", T + 40, None, {"id": 6}),
        (104, "s.shop.user", "d", T + 40, {"id": 1}, None),
        (105, "s.shop.gone", "c", T + 5, None, {"id": 7})])
    env = cdc.change_envelopes(data, "shop")
    routed = {r.seq: r for r in routing.route_changes(env, routing.latest_rules(rule_env)).collect()}
    assert sorted(routed) == [100, 101, 102, 103, 105]
    assert (routed[100].route, routed[100].sink_table, routed[100].columns) == ("dim", "dim_user", ["id", "name", "phone"])
    assert (routed[101].route, routed[101].columns) == ("fact", ["amount", "id"])
    assert (routed[102].route, routed[102].reason, routed[102].sink_table) == ("unrouted", "unsupported_sink", None)
    assert (routed[103].route, routed[103].reason) == ("unrouted", "no_rule")
    assert routed[105].reason == "no_rule"
    as_of = {r.seq: r for r in routing.route_changes_as_of(env, rule_env).collect()}
    # committed at T+5, while the rule for "gone" was still live
    assert (as_of[105].route, as_of[105].sink_table) == ("fact", "dwd_gone")
    assert as_of[100].columns == ["id", "name", "phone"]


def test_column_wise_upsert(spark):
    images = spark.createDataFrame([
        (1, "dim_u", {"id": "1", "name": "A", "phone": "p1"}, "id"),
        (2, "dim_u", {"id": "1", "name": "B"}, "id"),
        (3, "dim_u", {"id": "1", "phone": None}, "id"),
        (4, "dim_u", {"name": "no key"}, "id"),
        (5, "dim_u", {"id": "2", "name": "O'Neil"}, "id")],
        "seq bigint, sink_table string, image map<string,string>, primary_key string")
    cells = {(r.pk, r.column_name): r.value for r in dims.build_dims(images).collect()}
    assert cells == {("1", "id"): "1", ("1", "name"): "B", ("1", "phone"): None,
                     ("2", "id"): "2", ("2", "name"): "O'Neil"}


def _env(spark, rows):
    return cdc.change_envelopes(changes(spark, rows), "shop")


def test_typed_fact_parsing(spark):
    rows = [
        (1, "s.shop.order_info", "c", T, None, {"id": 1, "total_amount": "10.5", "create_time": "2026-06-01 10:00:00"}),
        (2, "s.shop.order_info", "c", T, None, {"id": "2", "total_amount": 1.25, "create_time": "2026-06-01 23:59:59"}),
        (3, "s.shop.order_info", "c", T, None, {"id": 3, "total_amount": 1.255, "create_time": "2026-06-01 10:00:00"}),
        (4, "s.shop.order_info", "c", T, None, {"id": 4, "create_time": "2026-06-01 1:00:00"}),
        (5, "s.shop.order_info", "c", T, None, {"id": 5, "create_time": "2026-02-30 10:00:00"}),
        (6, "s.shop.order_info", "c", T, None, {"id": 6.5, "create_time": "2026-06-01 10:00:00"}),
        (7, "s.shop.order_info", "c", T, None, {"total_amount": 1, "create_time": "2026-06-01 10:00:00"}),
        (8, "s.shop.order_info", "c", T, None, {"id": 8, "user_id": None, "create_time": "2026-06-01 10:00:00"}),
        (9, "s.shop.order_info", "u", T, None, {"id": 9, "create_time": "2026-06-01 10:00:00"})]
    parsed = orders.parse_orders(_env(spark, rows))
    valid = {r.seq: r for r in orders.valid_facts(parsed).collect()}
    assert sorted(valid) == [1, 2, 8]
    assert valid[1].total_amount == Decimal("10.50") and valid[2].total_amount == Decimal("1.25")
    assert valid[2].create_ts == 1_780_358_399_000
    assert (valid[2].create_date, valid[2].create_hour) == ("2026-06-01", "23")
    assert valid[8].user_id is None


def test_interval_join_bounds_and_enrichment(spark):
    base = "2026-06-01 10:00:%02d"
    rows = [(1, "s.shop.order_info", "c", T, None,
             {"id": 1, "user_id": 7, "province_id": 1, "total_amount": 5, "create_time": base % 10})]
    for i, off in enumerate([-3, -2, 0, 2, 3]):
        rows.append((10 + i, "s.shop.order_detail", "c", T, None,
                     {"id": 10 + i, "order_id": 1, "sku_id": 99 if off == 0 else 5, "sku_name": "mine",
                      "create_time": base % (10 + off)}))
    env = _env(spark, rows)
    o = orders.valid_facts(orders.parse_orders(env))
    d = orders.valid_facts(orders.parse_details(env))
    cells = spark.createDataFrame([
        ("dim_user_info", "7", "birthday", "2000-01-01"), ("dim_user_info", "7", "gender", "F"),
        ("dim_sku_info", "5", "sku_name", "theirs"), ("dim_sku_info", "5", "spu_id", "3")],
        "sink_table string, pk string, column_name string, value string")
    wide = {r.detail_id: r for r in orders.order_wide(orders.order_wide_rows(o, d, cells)).collect()}
    assert sorted(wide) == [11, 12, 13]
    assert wide[12].sku_name == "mine" and wide[11].sku_name == "theirs" and wide[11].spu_id == 3
    # 2000-01-01 to 2026-06-15 in 365-day years
    assert wide[11].user_age == 26 and wide[11].user_gender == "F"
    assert wide[11].province_name is None
    misses = {r.dimension: (r.null_keys, r.misses) for r in orders.lookup_misses(orders.order_wide_rows(o, d, cells)).collect()}
    assert misses["sku"] == (0, 1) and misses["province"] == (0, 3) and misses["spu"] == (1, 2)


def test_age_uses_365_day_years(spark):
    from shopflow.functions.time import date_or_datetime_to_ms, whole_years_between
    df = spark.createDataFrame([("2000-01-01",), ("2000-01-01 00:00:00",), ("bad",), (None,)], "b string")
    as_of = 1_703_635_200_000  # 2023-12-27 00:00:00 UTC
    got = [r.age for r in df.select(whole_years_between(date_or_datetime_to_ms(F.col("b")), F.lit(as_of)).alias("age")).collect()]
    assert got == [24, 24, None, None]


def test_payment_values_win(spark):
    rows = [(1, "s.shop.order_info", "c", T, None,
             {"id": 1, "user_id": 7, "total_amount": 5, "create_time": "2026-06-01 10:00:00"}),
            (2, "s.shop.order_detail", "c", T, None, {"id": 2, "order_id": 1, "create_time": "2026-06-01 10:00:00"}),
            (3, "s.shop.payment_info", "c", T, None,
             {"id": 3, "order_id": 1, "user_id": 8, "total_amount": 6, "create_time": "2026-06-01 10:15:00"}),
            (4, "s.shop.payment_info", "c", T, None,
             {"id": 4, "order_id": 1, "user_id": 8, "total_amount": 6, "create_time": "2026-06-01 10:15:01"})]
    env = _env(spark, rows)
    o = orders.valid_facts(orders.parse_orders(env))
    d = orders.valid_facts(orders.parse_details(env))
    p = orders.valid_facts(orders.parse_payments(env))
    empty = spark.createDataFrame([], "sink_table string, pk string, column_name string, value string")
    out = orders.payment_wide(p, orders.order_wide_rows(o, d, empty)).collect()
    assert [(r.payment_id, r.user_id, r.total_amount, r.order_create_time) for r in out] == [
        (3, 8, Decimal("6.00"), "2026-06-01 10:00:00")]


def test_retract_stream_steps(spark):
    rows = [(1, "s.shop.base_trademark", "c", T, None, {"id": 1, "tm_name": "A"}),
            (2, "s.shop.base_trademark", "u", T, {"id": 1, "tm_name": "A"}, {"id": 1, "tm_name": "B"}),
            (3, "s.shop.base_trademark", "d", T, {"id": 1, "tm_name": "B"}, None)]
    out = cdc.retract_stream(_env(spark, rows), ["id", "tm_name"]).orderBy("seq", "step").collect()
    assert [(r.seq, r.step, r.is_add, r.tm_name) for r in out] == [
        (1, 0, True, "A"), (2, 0, False, "A"), (2, 1, True, "B"), (3, 0, False, "B")]
    assert cdc.current_rows(_env(spark, rows), "id", ["id", "tm_name"]).count() == 0


def test_merge_fills_only_nulls_from_the_same_detail(spark):
    a = spark.createDataFrame([(1, "x", None), (2, None, None), (3, None, "keep")],
                              "detail_id bigint, f string, g string")
    b = spark.createDataFrame([(1, "other", "g1"), (2, "f2", "g2")], "detail_id bigint, f string, g string")
    got = sorted(tuple(r) for r in orders.merge_wide(a, b).collect())
    assert got == [(1, "x", "g1"), (2, "f2", "g2"), (3, None, "keep")]


def test_dim_lookup_copies_mapped_columns(spark):
    facts = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id bigint, user_id bigint")
    cells = spark.createDataFrame([("dim_user_info", "10", "gender", "F"), ("dim_user_info", "10", "name", "A")],
                                  "sink_table string, pk string, column_name string, value string")
    out = orders.dim_lookup(facts, cells, "dim_user_info", "user_id", {"buyer_gender": "gender"}, found="user")
    got = sorted((r.id, r.buyer_gender, r.user_found) for r in out.collect())
    assert got == [(1, "F", True), (2, None, False), (3, None, False)]
    assert set(out.columns) == {"id", "user_id", "buyer_gender", "user_found"}
