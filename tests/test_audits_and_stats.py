"""Audits and statistics on a few hand-written rows, and against direct readings of their rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.operators import orders, reports
from shopflow.plans import batch

DAY = 86_400_000
T0 = 1_780_272_000_000  # 2026-06-01


def test_life_of_an_order(spark):
    image = lambda status, at: {"id": "1", "order_status": status, "create_time": "2026-06-01 00:00:00", "operate_time": at}
    env = spark.createDataFrame([(1, image("1001", None)), (2, image("1002", "2026-06-01 00:01:30")), (3, image("1002", "later")),
                                 (4, image("1004", "2026-06-02 00:00:00")), (5, {"id": "x"}), (6, {"id": "2"})],
                                "seq long, after map<string,string>")
    rows = {r.order_id: tuple(r)[1:] for r in orders.order_lifecycle(env).collect()}
    assert rows == {1: ("1004", "2026-06-01 00:00:00", "2026-06-01 00:01:30", None, "2026-06-02 00:00:00", 4, 90),
                    2: (None, None, None, None, None, 1, None)}


def test_abandoned_carts_equal_a_direct_search(spark, odd_dir):
    carts = orders.valid_carts(batch.shop_envelopes(spark, odd_dir, ["cart_info"], batch.INSERTS)).collect()
    bought = {}
    for o in batch.valid_orders(spark, odd_dir).select("user_id", "create_ts").collect():
        bought.setdefault(o.user_id, []).append(o.create_ts)
    want = {}
    for c in carts:
        saved = c.user_id is not None and any(0 <= t - c.create_ts <= DAY for t in bought.get(c.user_id, []))
        total, lost = want.get(c.create_time[:10], (0, 0))
        want[c.create_time[:10]] = total + 1, lost + (not saved)
    got = {r.create_date: (r.carts, r.abandoned) for r in batch.cart_abandonment_daily(spark, odd_dir).collect()}
    assert got == want


def test_an_order_a_day_later_still_saves_the_cart(spark):
    stamp = lambda ts: dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    carts = spark.createDataFrame([(u, ts, stamp(ts)) for u, ts in [(1, T0 + 5000), (1, T0 + 4000), (2, T0), (None, T0), (3, T0 + 9000)]],
                                  "user_id long, create_ts long, create_time string")
    placed = spark.createDataFrame([(1, T0 + 5000 + DAY), (2, T0), (3, T0 + 8000), (None, T0)], "user_id long, create_ts long")
    (row,) = reports.cart_abandonment_daily(carts, placed).collect()
    assert (row.create_date, row.carts, row.abandoned) == ("2026-06-01", 5, 3)


def test_keywords_are_counted_however_typed(spark):
    day = dt.date(2026, 6, 1)
    pages = spark.createDataFrame([(day, "a", "keyword", " Red\t\n MUG "), (day, "a", "keyword", "red mug"), (day, "b", "keyword", "RED mug"),
                                   (day, "b", "keyword", " "), (day, "b", "keyword", None), (day, "b", "sku_id", "red mug"),
                                   (day, "b", "keyword", "red\u00a0mug"), (day, "b", "keyword", "ÉTÉ")],
                                  "event_date date, mid string, item_type string, item string")
    rows = {r.keyword: (r.searches, r.devices) for r in reports.search_keyword_daily(pages).collect()}
    assert rows == {"red mug": (3, 2), "red\u00a0mug": (1, 1), "été": (1, 1)}


def test_visitor_stats_add_up_to_the_jobs_they_summarise(spark, odd_dir):
    stats = batch.dws_visitor_stats(spark, odd_dir)
    total = stats.agg(*[F.sum(c) for c in ("page_views", "unique_visits", "entries", "bounces")]).first()
    jobs = (batch.visit_pages, batch.dwm_unique_visit, batch.entry_pages, batch.dwm_user_jump_detail)
    assert tuple(total) == tuple(job(spark, odd_dir).count() for job in jobs)
    assert stats.count() == stats.select(*reports.VISITOR_GROUP).distinct().count()


def test_product_stats_add_up_to_the_jobs_they_summarise(spark, odd_dir):
    stats = batch.dws_product_stats(spark, odd_dir)
    total = stats.agg(F.sum("displays"), F.sum("units"), F.sum("amount"), F.sum("orders")).first()
    shown = batch.display_log(spark, odd_dir).filter(r"item_type = 'sku_id' AND item RLIKE '^[0-9]{1,18}\\z'").count()
    lines = batch.order_detail_interval_join(spark, odd_dir).filter("sku_id IS NOT NULL")
    sold = lines.agg(F.sum("sku_num"), F.sum("split_total_amount"), F.countDistinct("create_date", "sku_id", "order_id")).first()
    assert tuple(total) == (shown, *sold)
