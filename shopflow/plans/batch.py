"""Batch jobs of the warehouse, one function per published table or report.

Every job takes a session and the folder holding the raw input tables and returns a lazy
DataFrame; nothing is collected.  Jobs that share a step call the same operator, so the
definitions below read as the warehouse's data lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.names import to_camel_case
from shopflow.session import shared_dir
from shopflow.operators import audits, cdc, dims, logs, orders, ordering, reports, routing, visits
from shopflow.sources import archive, broker
from shopflow.sources.tables import read_change_feed, read_log, read_rule_feed

SHOP = "shop"
LATE_SHORT_MS = 2_000
LATE_LONG_MS = 2 * 86_400_000


# ---- shared steps ------------------------------------------------------------------------

def parsed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.parse_log_lines(read_log(spark, base_dir))


def log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.log_records(parsed_log(spark, base_dir))


def shop_envelopes(spark: SparkSession, base_dir: str, tables: list[str] | None = None,
                   ops: tuple[str, ...] | None = None) -> DataFrame:
    return cdc.change_envelopes(read_change_feed(spark, base_dir), SHOP, tables, ops)


def rule_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.change_envelopes(read_rule_feed(spark, base_dir))


def live_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.latest_rules(rule_envelopes(spark, base_dir))


def routed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_changes(shop_envelopes(spark, base_dir), live_rules(spark, base_dir))


def dim_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension state from the changes of tables that have a dimension rule."""
    rules = live_rules(spark, base_dir)
    dim_tables = rules.filter(F.col("sink_type") == "hbase").select(F.col("source_table").alias("table_name"))
    env = cdc.change_envelopes(read_change_feed(spark, base_dir), SHOP, table_filter=dim_tables)
    return dims.build_dims(routing.dim_images(routing.route_changes(env, rules)))


INSERTS = ("c", "r")


def mistyped() -> Column:
    """What the fact parsers must know of an image beyond its texts."""
    return orders.mistyped(F.col("after"), F.col("after_doc")).alias("mistyped")


def fact_envelopes(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return cdc.change_envelopes(read_change_feed(spark, base_dir), SHOP, [table], INSERTS, extra=(mistyped(),))


def valid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.valid_facts(orders.parse_orders(fact_envelopes(spark, base_dir, "order_info")))


def valid_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.valid_facts(orders.parse_details(fact_envelopes(spark, base_dir, "order_detail")))


def valid_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.valid_facts(orders.parse_payments(fact_envelopes(spark, base_dir, "payment_info")))


def order_lines(spark: SparkSession, base_dir: str, *lookups: str) -> DataFrame:
    """Order wide rows for a report that needs only some of the dimensions, or none."""
    cells = dim_cells(spark, base_dir) if lookups else None
    return orders.order_wide(orders.order_wide_rows(
        valid_orders(spark, base_dir), valid_details(spark, base_dir), cells, lookups=lookups))


def order_wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows with internal columns; the dimension state is built once and cut from lineage.

    Six lookups read the same dimension rows; without the cut each would rebuild them,
    since the per-table filter is pushed into the build and the six builds no longer match.
    """
    shared_dir(spark)
    rows = dims.dim_rows(dim_cells(spark, base_dir)).checkpoint()
    return orders.order_wide_rows(valid_orders(spark, base_dir), valid_details(spark, base_dir),
                                  None, rows=rows)


def visit_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.visit_pages(log_records(spark, base_dir))


def dwm_visit_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per visit of a device, with the path taken."""
    return visits.visit_details(visit_pages(spark, base_dir))


# ---- log jobs ------------------------------------------------------------------------------

def topic_read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log topic as text lines with their positions and arrival times."""
    return read_log(spark, base_dir)


def log_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with valid, reason (first failing check) and the line unchanged."""
    return logs.quarantine(parsed_log(spark, base_dir))


def new_visitor_fix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device only the first message claiming to be new keeps the claim."""
    return logs.new_visitor_flags(log_records(spark, base_dir))


def start_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.start_records(log_records(spark, base_dir)).select(
        "seq", "mid", "ts", "entry", "loading_ms")


def page_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.page_records(log_records(spark, base_dir)).select(
        "seq", "mid", "ts", "page_id", "last_page_id", "item", "during_ms", "has_page")


def display_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.display_rows(log_records(spark, base_dir)).select(
        "seq", "display_index", "page_id", "item", "item_type", "kind", "pos")


def entry_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.entry_pages(log_records(spark, base_dir)).select("seq", "mid", "ts", "page_id")


def dwd_log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, page, display and dirty rows of the log, with corrected new-visitor flags."""
    return logs.split_log(parsed_log(spark, base_dir))


def dwm_unique_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first entry page per UTC day."""
    pages = visit_pages(spark, base_dir)
    return visits.unique_visits(pages.filter(F.col("is_entry")))


def dwm_user_jump_detail(spark: SparkSession, base_dir: str, within_ms: int = visits.BOUNCE_WITHIN_MS) -> DataFrame:
    """Entry pages not followed within 10 s by a non-entry page of the same device."""
    return visits.bounces(visit_pages(spark, base_dir), within_ms)


def bounce_matched(spark: SparkSession, base_dir: str, within_ms: int = visits.BOUNCE_WITHIN_MS) -> DataFrame:
    b = dwm_user_jump_detail(spark, base_dir, within_ms)
    return b.filter(F.col("reason") == "matched").select("seq", "mid", "ts", "page_id")


def bounce_timed_out(spark: SparkSession, base_dir: str, within_ms: int = visits.BOUNCE_WITHIN_MS) -> DataFrame:
    b = dwm_user_jump_detail(spark, base_dir, within_ms)
    return b.filter(F.col("reason") == "timed_out").select("seq", "mid", "ts", "page_id")


def raw_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line verbatim with its UTC arrival date, the archive's partition."""
    return archive.archive_rows(read_log(spark, base_dir))


def late_log_rows(spark: SparkSession, base_dir: str,
                  rows_per_chunk: int = ordering.ROWS_PER_CHUNK) -> DataFrame:
    """Valid records whose ts lies more than 2 s below the largest ts seen before them."""
    raw = read_log(spark, base_dir)
    layout = ordering.chunk_layout(raw.select("seq"), "seq", rows_per_chunk)
    recs = logs.parse_log_lines(raw).filter(F.col("valid")).select("seq", "mid", "ts")
    marked = ordering.preceding_max(recs, "seq", "ts", layout, "mark")
    # two times can lie further apart than a BIGINT holds; such a lag is the largest BIGINT
    lag = F.col("mark").cast("decimal(20,0)") - F.col("ts")
    return (marked.withColumn("lag", lag)
            .withColumn("late_2s", F.col("lag") > LATE_SHORT_MS)
            .withColumn("late_2d", F.col("lag") > LATE_LONG_MS)
            .filter(F.col("late_2s"))
            .select("seq", "mid", "ts", F.least("lag", F.lit(2**63 - 1)).cast("long").alias("lag_ms"), "late_2s", "late_2d"))


def marked_pages(spark: SparkSession, base_dir: str, allowance_ms: int = LATE_SHORT_MS) -> DataFrame:
    """Page records with ``late``: whether a live job with this allowance may have missed them."""
    raw = read_log(spark, base_dir)
    layout = ordering.chunk_layout(raw.select("seq"), "seq")
    pages = logs.page_records(logs.log_records(logs.parse_log_lines(raw))).select("seq", "mid", "ts", "page_id", "last_page_id", "has_page")
    lag = F.col("mark").cast("decimal(20,0)") - F.col("ts")
    return ordering.preceding_max(pages, "seq", "ts", layout, "mark").withColumn("late", F.coalesce(lag > allowance_ms, F.lit(False))).drop("mark")


def dirty_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dirty_log_summary(logs.dirty_lines(parsed_log(spark, base_dir)))


def busiest_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busiest_devices(logs.page_records(log_records(spark, base_dir)))


def approx_daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_daily_devices(log_records(spark, base_dir))


def approx_top_displayed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_displayed_items(logs.display_rows(log_records(spark, base_dir)))


def daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily visits split into new and returning by the corrected new-visitor flag."""
    records = log_records(spark, base_dir)
    pages = visits.visit_pages(records)
    uv = visits.unique_visits(pages.filter(F.col("is_entry")), extra=("is_new_claimed", "claims_new"))
    flagged = logs.fix_new_visitor(uv, logs.first_new_claims(records))
    return reports.daily_unique_visitors(flagged)


def daily_bounce_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = visit_pages(spark, base_dir)
    return reports.daily_bounce_rate(pages.filter(F.col("is_entry")), visits.bounces(pages))


def page_transitions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.page_transitions_daily(logs.page_records(log_records(spark, base_dir)))


def page_dwell_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time spent on each page per day, with exact medians."""
    return reports.page_dwell_daily(logs.page_records(log_records(spark, base_dir)).filter("has_page"))


def visitor_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the devices first seen on a day that visit again on each later day."""
    return reports.visitor_retention_daily(dwm_unique_visit(spark, base_dir))


def search_keyword_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """What visitors search for each day, however they type it."""
    return reports.search_keyword_daily(visit_pages(spark, base_dir))


def dws_visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly visitor figures by app version, channel, area and corrected new-visitor flag."""
    records = log_records(spark, base_dir)
    pages = visits.visit_pages(records)
    flagged = logs.fix_new_visitor(logs.with_common(pages, "ver", "ch", "area"), logs.first_new_claims(records))
    return reports.visitor_stats(flagged, visits.unique_visits(pages.filter(F.col("is_entry"))), visits.bounces(pages))


def dws_product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily figures per SKU from the log and the shop database, from first display to payment."""
    records = log_records(spark, base_dir)
    placed = valid_orders(spark, base_dir)
    events = orders.sku_events(shop_envelopes(spark, base_dir, list(orders.SKU_EVENTS), INSERTS))
    return reports.product_stats(
        logs.display_rows(records), visits.visit_pages(records), events,
        orders.interval_join(placed, valid_details(spark, base_dir)),
        reports.paid_in_time(placed, valid_payments(spark, base_dir)))


def dwd_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, page and display records with every field the app sent."""
    return logs.whole_records(log_records(spark, base_dir))


def display_exposure_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.display_exposure_daily(logs.display_rows(log_records(spark, base_dir)))


# ---- change jobs ---------------------------------------------------------------------------

def ods_cdc_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot and later changes of database shop as envelopes."""
    return shop_envelopes(spark, base_dir)


def cdc_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes of every database in the feed."""
    return cdc.change_envelopes(read_change_feed(spark, base_dir))


def cdc_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.change_quarantine(cdc.classify_changes(read_change_feed(spark, base_dir)))


def cdc_drop_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.drop_deletes(shop_envelopes(spark, base_dir)).select("seq", "table_name", "type")


def routing_rules_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_rules(spark, base_dir)


def dwd_db_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route of every non-delete change: fact, dim or unrouted, with the payload's columns."""
    return routing.route_table(routed_changes(spark, base_dir))


def dwd_db_route_live_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes by the rules in force at each change's commit time."""
    routed = routing.route_changes_as_of(shop_envelopes(spark, base_dir), rule_envelopes(spark, base_dir))
    return routing.route_table(routed)


def cdc_route_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.fact_payloads(routed_changes(spark, base_dir))


def message_broker_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every routed fact as a message to the topic that its rule names, keyed by the row's id."""
    facts = routing.fact_payloads(routed_changes(spark, base_dir))
    return broker.to_messages(facts, F.col("sink_table"), "payload", F.col("payload")["id"])


def dim_column_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.dim_images(routed_changes(spark, base_dir)).select("seq", "sink_table", "image")


def dim_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.dim_schemas(live_rules(spark, base_dir))


def unrouted_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.unrouted(routed_changes(spark, base_dir))


def dim_tables_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cells of every dimension table after all routed changes."""
    return dim_cells(spark, base_dir)


TRADEMARK_COLUMNS = ["id", "tm_name", "logo_url"]


def cdc_table_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of base_trademark, deletes applied, queried through a typed temp view."""
    env = shop_envelopes(spark, base_dir, ["base_trademark"])
    current = cdc.current_rows(env, "id", TRADEMARK_COLUMNS)
    current.createOrReplaceTempView("base_trademark_current")
    return spark.sql("SELECT id, tm_name, logo_url FROM base_trademark_current")


def cdc_retract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    env = shop_envelopes(spark, base_dir, ["base_trademark"])
    return cdc.retract_stream(env, TRADEMARK_COLUMNS)


def route_volume_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.route_volume_daily(routed_changes(spark, base_dir))


PROVINCE_QUERY = """
SELECT after['id'] AS id, after['name'] AS name, after['area_code'] AS area_code,
       after['iso_code'] AS iso_code, after['iso_3166_2'] AS iso_3166_2
FROM shop_snapshot WHERE table_name = 'base_province'
"""


def jdbc_query_camel(spark: SparkSession, base_dir: str) -> DataFrame:
    """A SQL query over the shop snapshot returned with camelCase column names."""
    from shopflow.sources.tables import SNAPSHOT_TABLE, read_table
    snap = read_table(spark, base_dir, SNAPSHOT_TABLE).select("seq", "topic", "op", "ts_ms", "before", "after")
    cdc.change_envelopes(snap, SHOP).createOrReplaceTempView("shop_snapshot")
    return to_camel_case(spark.sql(PROVINCE_QUERY))


# ---- order jobs ----------------------------------------------------------------------------

def order_info_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_orders(spark, base_dir).select(*orders.ORDER_PARSE_COLUMNS)


def order_detail_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_details(spark, base_dir).select(*orders.DETAIL_PARSE_COLUMNS)


def payment_info_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_payments(spark, base_dir).select(*orders.PAYMENT_PARSE_COLUMNS)


def fact_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, order lines and payments that cannot be typed, as delivered, with the fields at fault."""
    raw = read_change_feed(spark, base_dir).filter(
        (cdc.topic_part(1) == SHOP) & cdc.topic_part(2).isin(*orders.FACT_FIELDS) & F.lower("op").isin(*INSERTS))
    return orders.dirty_facts(cdc.envelopes(cdc.classify_changes(raw), F.col("after").alias("after_text"), mistyped()))


def dwd_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order status updates that the live rules send to a topic, typed."""
    env = shop_envelopes(spark, base_dir, ["order_info"], ("u",))
    routed = routing.route_changes(env, live_rules(spark, base_dir))
    return orders.status_updates(routed.filter(F.col("route") == "fact"))


def order_detail_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    j = orders.interval_join(valid_orders(spark, base_dir), valid_details(spark, base_dir))
    return j.select(*orders.ORDER_WIDE_ORDER_COLUMNS, *orders.ORDER_WIDE_DETAIL_COLUMNS)


def order_detail_join_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.join_misses(valid_orders(spark, base_dir), valid_details(spark, base_dir))


def dwm_order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined with their lines within 2 s and enriched with six dimensions."""
    return orders.order_wide(order_wide_rows(spark, base_dir))


def order_wide_lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.lookup_misses(order_wide_rows(spark, base_dir))


def order_wide_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined order lines without dimensions, filled from the enriched rows of the same detail."""
    joined = orders.interval_join(valid_orders(spark, base_dir), valid_details(spark, base_dir))
    bare = joined.select(*orders.ORDER_WIDE_ORDER_COLUMNS, *orders.ORDER_WIDE_DETAIL_COLUMNS,
                         *[F.lit(None).cast(t).alias(c) for c, t in _dim_types()])
    return orders.merge_wide(bare, dwm_order_wide(spark, base_dir))


def _dim_types():
    ints = {"user_age": "int", "spu_id": "bigint", "tm_id": "bigint", "category3_id": "bigint",
            "split_feight_fee": orders.MONEY}
    cols = orders.ORDER_WIDE_DIM_COLUMNS + ["split_feight_fee", "expire_time", "operate_time"]
    return [(c, ints.get(c, "string")) for c in cols]


def dwm_payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined with the wide rows of orders created up to 15 min before."""
    return orders.payment_wide(valid_payments(spark, base_dir), order_wide_rows(spark, base_dir))


def province_daily_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.province_daily_orders(order_lines(spark, base_dir, "province"))


def sku_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sku_daily_sales(order_lines(spark, base_dir))


def top_skus_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_skus_daily(sku_daily_sales(spark, base_dir))


def category_trademark_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_trademark_sales(order_lines(spark, base_dir, "sku", "category3", "trademark"))


def order_payment_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.order_payment_conversion(valid_orders(spark, base_dir), valid_payments(spark, base_dir))


def hourly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_orders(valid_orders(spark, base_dir))


def user_demographic_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_demographic_orders(order_lines(spark, base_dir, "user"))


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(valid_orders(spark, base_dir))


def order_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transitions of orders (created, paid, cancelled, finished) from order updates."""
    return orders.status_changes(shop_envelopes(spark, base_dir, ["order_info"], ("u",)))


def dim_cell_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values every dimension cell has held, each with its commit-time validity interval."""
    rules = live_rules(spark, base_dir)
    dim_tables = rules.filter(F.col("sink_type") == "hbase").select(F.col("source_table").alias("table_name"))
    env = cdc.change_envelopes(read_change_feed(spark, base_dir), SHOP, table_filter=dim_tables)
    return dims.cell_history(routing.dim_images(routing.route_changes(env, rules), with_time=True))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with the times of its statuses and its current status."""
    return orders.order_lifecycle(shop_envelopes(spark, base_dir, ["order_info"], (*INSERTS, "u")))


def cart_abandonment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day the share of carts that no order of the same user follows within a day."""
    carts = orders.valid_carts(shop_envelopes(spark, base_dir, ["cart_info"], INSERTS))
    return reports.cart_abandonment_daily(carts, valid_orders(spark, base_dir))


def order_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the app channel and page where its buyer was last seen before."""
    records = logs.with_common(log_records(spark, base_dir), "uid", "ch")
    return reports.order_touches(valid_orders(spark, base_dir), visits.visit_pages(records))


def sku_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs that are bought together, and how much more often than by chance."""
    return reports.bought_together(valid_details(spark, base_dir))


# ---- audits ----------------------------------------------------------------------------------

def cdc_gap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that show that the feed has lost an earlier change of the same row."""
    images = [cdc.json_fields(f"{name}_doc").alias(f"{name}_json") for name in ("before", "after")]
    return audits.change_gaps(cdc.change_envelopes(read_change_feed(spark, base_dir), extra=tuple(images)))


def order_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines sold at another price than the SKU's list price at that time."""
    prices = orders.list_prices(shop_envelopes(spark, base_dir, ["sku_info"], (*INSERTS, "u")))
    return audits.price_differences(valid_details(spark, base_dir), prices)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that do not fit their order, and orders marked paid that have no payment."""
    marked = orders.paid_updates(shop_envelopes(spark, base_dir, ["order_info"], ("u",)))
    return audits.payment_issues(valid_orders(spark, base_dir), valid_payments(spark, base_dir), marked)
