"""Daily reports over the detail and derived layers.

All are grouped aggregates; distinct counts are taken in two steps (group by the distinct
key first) where a plain ``count(distinct)`` would expand every row once per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import MS_PER_DAY, event_time, utc_date_of_ms, utc_date_of_timestamp
from shopflow.operators.ordering import latest_so_far

SUM_MONEY = "decimal(26,2)"


def dirty_log_summary(dirty: DataFrame) -> DataFrame:
    return (dirty.withColumn("arrival_date", utc_date_of_timestamp(F.col("arrived_at")))
            .groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("lines")))


def route_volume_daily(routed: DataFrame) -> DataFrame:
    return (routed.withColumn("commit_date", utc_date_of_ms(F.col("ts_ms")))
            .groupBy("commit_date", "table_name", "route").agg(F.count(F.lit(1)).alias("changes")))


def busiest_devices(pages: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` devices by page records; ties rank the smaller mid first."""
    per_day = pages.groupBy("mid", "event_date").agg(F.count(F.lit(1)).alias("n"))
    per_mid = per_day.groupBy("mid").agg(F.sum("n").alias("pages"),
                                         F.count(F.lit(1)).alias("active_days"))
    best = per_mid.orderBy(F.col("pages").desc(), F.col("mid").asc()).limit(top)
    w = Window.orderBy(F.col("pages").desc(), F.col("mid").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "mid", "pages",
                       "active_days")


def approx_daily_devices(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct devices per day; 1% standard error, fixed memory per day."""
    return records.groupBy("event_date").agg(
        F.approx_count_distinct("mid", rsd).alias("devices_estimate"))


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of total_amount per province with rank error ~1/accuracy."""
    valid = orders.filter(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy("province_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("province_id", "orders",
                    F.col("q")[0].cast("decimal(16,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(16,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(16,2)").alias("p99")))


def top_displayed_items(displays: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of their day's displays (null items ignored).

    Counts are exact: the (day, item) domain is bounded by the catalogue, so map-side
    combining keeps the shuffle small at any volume, and exact counts meet any error bound.
    """
    named = displays.filter(F.col("item").isNotNull())
    per_item = named.groupBy("event_date", "item").agg(F.count(F.lit(1)).alias("c"))
    per_day = per_item.groupBy("event_date").agg(F.sum("c").alias("n"))
    return (per_item.join(per_day, "event_date")
            .filter(F.col("c") >= F.col("n") * F.lit(share))
            .select("event_date", "item", F.col("c").alias("displays_estimate")))


def daily_unique_visitors(visits: DataFrame) -> DataFrame:
    """visits: rows of the unique-visit table with the corrected ``is_new``."""
    new = (F.col("is_new") == "1").cast("bigint")
    return (visits.groupBy("visit_date")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum(F.coalesce(new, F.lit(0))).alias("new_visitors"))
            .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors")))


def daily_bounce_rate(entries: DataFrame, bounce_rows: DataFrame) -> DataFrame:
    e = entries.groupBy("event_date").agg(F.count(F.lit(1)).alias("entries"))
    b = (bounce_rows.withColumn("event_date", utc_date_of_ms(F.col("ts")))
         .groupBy("event_date")
         .agg(F.sum((F.col("reason") == "matched").cast("bigint")).alias("matched"),
              F.sum((F.col("reason") == "timed_out").cast("bigint")).alias("timed_out")))
    # entries whose time no date can hold are a group of their own
    j = e.join(b.withColumnRenamed("event_date", "bounce_date"), F.col("event_date").eqNullSafe(F.col("bounce_date")), "left")
    return j.select("event_date", "entries",
                    F.coalesce("matched", F.lit(0)).alias("matched"),
                    F.coalesce("timed_out", F.lit(0)).alias("timed_out")).withColumn(
        "bounce_rate", (F.col("matched") + F.col("timed_out")) / F.col("entries"))


def page_transitions_daily(pages: DataFrame) -> DataFrame:
    moves = pages.filter(F.col("has_page") & (F.coalesce(F.col("last_page_id"), F.lit("")) != ""))
    per_mid = moves.groupBy("event_date", "last_page_id", "page_id", "mid").agg(
        F.count(F.lit(1)).alias("n"))
    return per_mid.groupBy("event_date", "last_page_id", "page_id").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("devices"))


def display_exposure_daily(displays: DataFrame) -> DataFrame:
    """displays (rows), devices (distinct mid), pages (distinct record seq) per (day, item).

    A page record belongs to exactly one device, so grouping by (day, item, mid, seq) first
    gives both distinct counts from one shuffle.
    """
    per_page = displays.groupBy("event_date", "item", "mid", "seq").agg(F.count(F.lit(1)).alias("n"))
    per_mid = per_page.groupBy("event_date", "item", "mid").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("pages"))
    return per_mid.groupBy("event_date", "item").agg(
        F.sum("n").alias("displays"), F.count(F.lit(1)).alias("devices"),
        F.sum("pages").alias("pages"))


def province_daily_orders(wide: DataFrame) -> DataFrame:
    per_order = wide.groupBy("create_date", "province_id", "order_id").agg(
        F.max("province_name").alias("province_name"),
        F.max("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("split_total_amount").alias("line_amount"))
    return per_order.groupBy("create_date", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(SUM_MONEY).alias("order_amount"),
        F.sum("lines").alias("lines"),
        F.sum("line_amount").cast(SUM_MONEY).alias("line_amount"))


def sku_daily_sales(wide: DataFrame) -> DataFrame:
    per_order = wide.groupBy("create_date", "sku_id", "order_id").agg(
        F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("amount"))
    return per_order.groupBy("create_date", "sku_id").agg(
        F.sum("units").alias("units"), F.sum("amount").cast(SUM_MONEY).alias("amount"),
        F.count(F.lit(1)).alias("orders"))


def top_skus_daily(sales: DataFrame, top: int = 10) -> DataFrame:
    w = Window.partitionBy("create_date").orderBy(F.col("amount").desc(), F.col("sku_id").asc())
    ranked = sales.filter(F.col("amount").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "create_date", F.col("rank").cast("int").alias("rank"), "sku_id", "amount", "units")


def category_trademark_sales(wide: DataFrame) -> DataFrame:
    per_order = wide.groupBy("category3_id", "tm_id", "order_id").agg(
        F.max("category3_name").alias("category3_name"), F.max("tm_name").alias("tm_name"),
        F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("amount"))
    return per_order.groupBy("category3_id", "tm_id").agg(
        F.max("category3_name").alias("category3_name"), F.max("tm_name").alias("tm_name"),
        F.sum("units").alias("units"), F.sum("amount").cast(SUM_MONEY).alias("amount"),
        F.count(F.lit(1)).alias("orders"))


def paid_in_time(orders: DataFrame, payments: DataFrame, within_ms: int = 15 * 60 * 1000) -> DataFrame:
    """create_date, order_id and ``paid``: whether a payment came within ``within_ms`` of the order."""
    o = orders.select(F.col("id").alias("order_id"), "create_date", F.col("create_ts").alias("order_ts"))
    p = payments.select(F.col("order_id").alias("p_order_id"), F.col("create_ts").alias("pay_ts"))
    j = o.join(p, o.order_id == p.p_order_id, "left").withColumn(
        "paid", F.coalesce(p.pay_ts.between(o.order_ts, o.order_ts + F.lit(within_ms)), F.lit(False)))
    return j.groupBy("create_date", "order_id").agg(F.max("paid").alias("paid"))


def order_payment_conversion(orders: DataFrame, payments: DataFrame,
                             within_ms: int = 15 * 60 * 1000) -> DataFrame:
    return (paid_in_time(orders, payments, within_ms).groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("paid").cast("bigint")).alias("paid_in_time"))
            .withColumn("conversion", F.col("paid_in_time") / F.col("orders")))


def hourly_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(SUM_MONEY).alias("amount"))


def age_band(age):
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 18, "under_18").when(age < 25, "18_24").when(age < 35, "25_34")
            .when(age < 50, "35_49").otherwise("50_plus"))


def user_demographic_orders(wide: DataFrame) -> DataFrame:
    per_order = wide.groupBy("order_id").agg(
        F.max("user_gender").alias("user_gender"), F.max("user_age").alias("user_age"),
        F.max("total_amount").alias("total_amount"))
    return (per_order.withColumn("age_band", age_band(F.col("user_age")))
            .groupBy("user_gender", "age_band")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(SUM_MONEY).alias("amount")))


def page_dwell_daily(pages: DataFrame) -> DataFrame:
    """Views, timed views, and mean and median of during_ms per day and page.

    Equal times are counted first, so a page that holds a third of all views sends one row per
    distinct time, and the exact median is read from these counts.
    """
    times = pages.groupBy("event_date", "page_id", "during_ms").agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("during_ms").isNotNull(), F.col("n"))
    return times.groupBy("event_date", "page_id").agg(
        F.sum("n").alias("views"), F.coalesce(F.sum(timed), F.lit(0).cast("long")).alias("timed_views"),
        (F.sum(F.col("during_ms").cast("double") * timed) / F.sum(timed)).alias("mean_ms"),
        F.percentile("during_ms", 0.5, F.col("n")).alias("median_ms"))


def visitor_retention_daily(visits: DataFrame) -> DataFrame:
    """Per first day of a device and number of days since: devices that visit, of all of that day.

    ``visits`` has one row per device and day; visits without a date take no part.
    """
    dated = visits.filter(F.col("visit_date").isNotNull())
    first = dated.groupBy("mid").agg(F.min("visit_date").alias("cohort_date"))
    days = (dated.join(first, "mid").groupBy("cohort_date", F.datediff("visit_date", "cohort_date").alias("day_number"))
            .agg(F.count(F.lit(1)).alias("devices")))
    cohorts = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_devices"))
    return days.join(cohorts, "cohort_date").select("cohort_date", "day_number", "devices", "cohort_devices",
                                                    (F.col("devices") / F.col("cohort_devices")).alias("retention"))


def search_keyword_daily(pages: DataFrame) -> DataFrame:
    """Searches and searching devices per day and keyword, whatever its case and white space."""
    typed = F.trim(F.regexp_replace(F.lower("item"), r"[ \t\r\n]+", " "))
    searches = (pages.filter(F.col("item_type") == "keyword").withColumn("keyword", typed)
                .filter(F.col("keyword") != ""))
    per_device = searches.groupBy("event_date", "keyword", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("event_date", "keyword").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("devices"))


VISITOR_GROUP = ["stat_hour", "ver", "ch", "area", "is_new"]


def visitor_stats(pages: DataFrame, visits: DataFrame, bounces: DataFrame) -> DataFrame:
    """Hourly page views, devices, visits, entries, bounces and time spent by version, channel, area and flag.

    ``pages`` has the corrected ``is_new``; ``visits`` and ``bounces`` name by ``seq`` the page records
    that they count, so each counts in the group of its own record.  A total time that no BIGINT holds is null.
    """
    hour_ms = 3_600_000
    marks = (visits.select("seq", F.lit(1).alias("visit"), F.lit(0).alias("bounce"))
             .unionByName(bounces.select("seq", F.lit(0).alias("visit"), F.lit(1).alias("bounce")))
             .groupBy("seq").agg(F.max("visit").alias("visit"), F.max("bounce").alias("bounce")))
    hour = event_time(F.floor(F.col("ts") / F.lit(hour_ms)) * F.lit(hour_ms))
    per_device = (pages.withColumn("stat_hour", hour).join(marks, "seq", "left")
                  .groupBy(*VISITOR_GROUP, "mid")
                  .agg(F.count(F.lit(1)).alias("page_views"), F.sum("visit").alias("unique_visits"),
                       F.sum(F.col("is_entry").cast("long")).alias("entries"), F.sum("bounce").alias("bounces"),
                       F.sum(F.col("during_ms").cast("decimal(19,0)")).alias("during_ms")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name)
    return per_device.groupBy(*VISITOR_GROUP).agg(
        total("page_views"), F.count(F.lit(1)).alias("devices"), total("unique_visits"), total("entries"),
        total("bounces"), F.sum("during_ms").try_cast("long").alias("during_ms"))


PRODUCT_COUNTS = ["displays", "detail_views", "carts", "favors", "comments", "orders", "units", "amount", "paid_orders"]


def product_stats(displays: DataFrame, pages: DataFrame, shop_events: DataFrame, order_lines: DataFrame,
                  paid: DataFrame) -> DataFrame:
    """Daily displays, detail views, carts, favourites, comments, orders and paid orders per SKU.

    ``shop_events`` has ``stat_date, sku_id, kind`` with kind carts, favors or comments; ``order_lines``
    are orders joined with their lines and ``paid`` tells which of these orders were paid in time.  Each
    source is counted by itself, so only one row per day and SKU of each reaches the last grouping.
    """
    item_sku = F.when(F.regexp_like("item", F.lit(r"^[0-9]+\z")), F.col("item").try_cast("long")).alias("sku_id")
    seen = (displays.filter(F.col("item_type") == "sku_id")
            .select(F.col("event_date").alias("stat_date"), item_sku, F.lit("displays").alias("kind")))
    viewed = (pages.filter((F.col("page_id") == "detail") & (F.col("item_type") == "sku_id"))
              .select(F.col("event_date").alias("stat_date"), item_sku, F.lit("detail_views").alias("kind")))
    events = seen.unionByName(viewed).unionByName(shop_events.select("stat_date", "sku_id", "kind"))
    per_order = (order_lines.groupBy("create_date", "sku_id", "order_id")
                 .agg(F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("amount"))
                 .join(paid, ["create_date", "order_id"], "left"))
    sold = (per_order.groupBy(F.col("create_date").cast("date").alias("stat_date"), "sku_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("amount").alias("amount"),
                 F.sum(F.col("paid").cast("long")).alias("paid_orders")))
    counted = events.groupBy("stat_date", "sku_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in PRODUCT_COUNTS[:5]])
    both = counted.unionByName(sold, allowMissingColumns=True).filter(F.col("sku_id").isNotNull())
    kind_of = lambda name: SUM_MONEY if name == "amount" else "long"
    return both.groupBy("stat_date", "sku_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind_of(name)).alias(name) for name in PRODUCT_COUNTS])


def cart_abandonment_daily(carts: DataFrame, orders: DataFrame, within_ms: int = MS_PER_DAY) -> DataFrame:
    """Per day the carts that no order of the same user follows within ``within_ms``.

    Carts and orders of one user and second are combined first.  The next order is then looked for
    within one period of a user and the period after it, so even the busiest user's rows are spread.
    """
    period = F.floor(F.col("ts") / F.lit(within_ms))
    put = (carts.groupBy("user_id", F.col("create_ts").alias("ts"), F.substring("create_time", 1, 10).alias("create_date"))
           .agg(F.count(F.lit(1)).alias("carts"))
           .select("user_id", "ts", "create_date", "carts", F.lit(None).cast("long").alias("order_ts"), period.alias("period")))
    bought = (orders.filter(F.col("user_id").isNotNull()).select("user_id", F.col("create_ts").alias("ts")).distinct()
              .select("user_id", "ts", F.lit(None).cast("string").alias("create_date"), F.lit(None).cast("long").alias("carts"),
                      F.col("ts").alias("order_ts"), F.explode(F.array(period, period - 1)).alias("period")))
    later = Window.partitionBy("user_id", "period").orderBy(F.col("ts").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    # carts without a user meet no order: they need no window, and would share one
    known = (put.filter(F.col("user_id").isNotNull()).unionByName(bought)
             .withColumn("next_order", F.min("order_ts").over(later)).filter(F.col("carts").isNotNull()))
    unknown = put.filter(F.col("user_id").isNull()).withColumn("next_order", F.lit(None).cast("long"))
    followed = F.coalesce(F.col("next_order") - F.col("ts") <= within_ms, F.lit(False))
    return (known.unionByName(unknown).groupBy("create_date")
            .agg(F.sum("carts").alias("carts"), F.sum(F.when(followed, 0).otherwise(F.col("carts"))).alias("abandoned"))
            .withColumn("abandonment_rate", F.col("abandoned") / F.col("carts")))


TOUCH = ("touch_seq", "touch_ts", "mid", "page_id", "ch")


def order_touches(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Each order with the last page that its buyer saw before ordering, on any device and however long ago.

    ``pages`` has ``seq, ts, mid, page_id, ch`` and ``uid``, which names a buyer only if written as the plain number.
    Orders without a user or such a page have nulls.
    """
    columns = ["seq", F.col("id").alias("order_id"), "user_id", "total_amount"]
    seen = pages.where(F.col("uid").isNotNull()).select(
        "uid", "ts", F.lit(0).alias("is_order"), "seq",
        F.struct(F.col("seq").alias("touch_seq"), F.col("ts").alias("touch_ts"), "mid", "page_id", "ch").alias("page"))
    placed = orders.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("uid"), F.col("create_ts").alias("ts"), F.lit(1).alias("is_order"), "seq",
        F.struct(*columns).alias("placed"))
    # pages of the same millisecond come before the order
    both = latest_so_far(seen.unionByName(placed, allowMissingColumns=True), "uid", ("ts", "is_order", "seq"), "page", "touch")
    found = both.where("is_order = 1").select("placed.*", *[F.col("touch")[name].alias(name) for name in TOUCH])
    return found.unionByName(orders.where(F.col("user_id").isNull()).select(*columns), allowMissingColumns=True)


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs that share an order: sku_a < sku_b, the orders with both and with each, and the lift.

    The lift says how many times more often than by chance the two are bought together.  A SKU counts once per
    order; lines without an order or SKU take no part.
    """
    baskets = lines.where("order_id IS NOT NULL AND sku_id IS NOT NULL").select("order_id", "sku_id").distinct()
    total = lines.where("order_id IS NOT NULL AND sku_id IS NOT NULL").select(F.countDistinct("order_id")).scalar()
    held = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("baskets"))
    side = lambda name: held.select(F.col("sku_id").alias(f"sku_{name}"), F.col("baskets").alias(f"baskets_{name}"))
    pairs = (baskets.withColumnRenamed("sku_id", "sku_a").join(baskets.withColumnRenamed("sku_id", "sku_b"), "order_id")
             .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    real = lambda name: F.col(name).cast("double")
    return (pairs.join(side("a"), "sku_a").join(side("b"), "sku_b")
            .select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b",
                    (real("baskets_both") * total / (real("baskets_a") * real("baskets_b"))).alias("lift")))
