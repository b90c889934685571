"""Visit paths, order channels and baskets on a few hand-written rows; the reference SQL covers whole tables."""

from decimal import Decimal

from shopflow.operators import ordering, reports, visits

HOUR = 3_600_000


def test_a_visit_lasts_until_the_next_entry_page(spark):
    pages = spark.createDataFrame([(1, "a", 5, "cart", False), (2, "a", 5, "home", True), (3, "a", 9 * HOUR, None, False),
                                   (4, "a", 9 * HOUR, "home", True), (5, "b", -HOUR, "home", True), (6, "b", 30 * HOUR, "list", False)],
                                  "seq long, mid string, ts long, page_id string, is_entry boolean")
    rows = {r.seq: tuple(r)[1:] for r in visits.visit_details(pages).collect()}
    assert rows == {1: ("a", False, 5, 5, 1, ["cart"]), 2: ("a", True, 5, 9 * HOUR, 2, ["home", None]),
                    4: ("a", True, 9 * HOUR, 9 * HOUR, 1, ["home"]), 5: ("b", True, -HOUR, 30 * HOUR, 2, ["home", "list"])}


def test_an_order_follows_the_last_page_of_its_buyer(spark):
    placed = spark.createDataFrame([(1, 11, 7, Decimal(5), 100), (2, 12, 7, Decimal(6), 50 * HOUR), (3, 13, None, None, 100), (4, 14, 8, None, 100)],
                                   "seq long, id long, user_id long, total_amount decimal(16,2), create_ts long")
    pages = spark.createDataFrame([(9, 100, "a", "home", "web", "7"), (8, 100, "b", "cart", None, "7"), (5, 101, "a", "list", "web", "7"),
                                   (6, 99, "a", "list", "web", "08"), (7, 99, "a", "list", "web", None)],
                                  "seq long, ts long, mid string, page_id string, ch string, uid string")
    rows = {r.seq: tuple(r)[1:] for r in reports.order_touches(placed, pages).collect()}
    assert rows == {1: (11, 7, Decimal(5), 9, 100, "a", "home", "web"), 2: (12, 7, Decimal(6), 5, 101, "a", "list", "web"),
                    3: (13, None, None, *[None] * 5), 4: (14, 8, None, *[None] * 5)}


def test_baskets_count_each_sku_once(spark):
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 6), (3, 7), (None, 5), (None, 6), (4, None)], "order_id long, sku_id long")
    (row,) = reports.bought_together(lines).collect()
    assert tuple(row) == (5, 6, 1, 1, 2, 1.5)


def test_the_latest_value_crosses_empty_periods(spark):
    rows = spark.createDataFrame([("k", 1, "x"), ("k", 25, None), ("k", 39, "y"), ("k", 77, None), ("l", 77, None)], "k string, at long, v string")
    found = ordering.latest_so_far(rows, "k", ("at",), "v", "latest", width=10).collect()
    assert {(r.k, r["at"]): r.latest for r in found} == {("k", 1): "x", ("k", 25): "x", ("k", 39): "y", ("k", 77): "y", ("l", 77): None}
