"""Order, order-line and payment facts, their two-second join and the wide tables.

Facts are the after images of insert envelopes of ``order_info``, ``order_detail`` and
``payment_info``, parsed strictly: integers are digits, money has at most two decimals and
fits DECIMAL(16,2), ``create_time`` is a real ``yyyy-MM-dd HH:mm:ss`` time read as UTC.  A row
with a missing id or create_time, or with a present value of the wrong type, is dirty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import (date_or_datetime_to_ms, datetime_text_to_ms, utc_date_of_ms,
                                     whole_years_between)
from shopflow.operators.dims import dim_frame, dim_frame_from_rows, dim_rows

MONEY = "decimal(16,2)"
ORDER_JOIN_LOWER_MS = -2_000
ORDER_JOIN_UPPER_MS = 2_000
PAYMENT_WITHIN_MS = 15 * 60 * 1000
# Age is measured to this instant unless another is given: 2026-06-15 00:00:00 UTC.
DEFAULT_AGE_AS_OF_MS = 1_781_481_600_000

ORDER_FIELDS = [("id", "int"), ("province_id", "int"), ("user_id", "int"),
                ("order_status", "text"), ("total_amount", "money"),
                ("activity_reduce_amount", "money"), ("coupon_reduce_amount", "money"),
                ("original_total_amount", "money"), ("feight_fee", "money"),
                ("expire_time", "text"), ("create_time", "time"), ("operate_time", "text")]
DETAIL_FIELDS = [("id", "int"), ("order_id", "int"), ("sku_id", "int"), ("sku_name", "text"),
                 ("order_price", "money"), ("sku_num", "int"), ("create_time", "time"),
                 ("split_total_amount", "money"), ("split_activity_amount", "money"),
                 ("split_coupon_amount", "money")]
PAYMENT_FIELDS = [("id", "int"), ("order_id", "int"), ("user_id", "int"), ("subject", "text"),
                  ("payment_type", "text"), ("total_amount", "money"), ("create_time", "time"),
                  ("callback_time", "text")]

ORDER_WIDE_ORDER_COLUMNS = ["order_id", "order_status", "create_time", "create_date", "create_hour",
                            "province_id", "user_id", "total_amount", "activity_reduce_amount",
                            "coupon_reduce_amount", "original_total_amount", "feight_fee"]
ORDER_WIDE_DETAIL_COLUMNS = ["detail_id", "sku_id", "sku_name", "order_price", "sku_num",
                             "split_activity_amount", "split_coupon_amount", "split_total_amount"]
ORDER_WIDE_DIM_COLUMNS = ["user_age", "user_gender", "province_name", "province_area_code",
                          "province_iso_code", "province_3166_2_code", "spu_id", "tm_id",
                          "category3_id", "spu_name", "tm_name", "category3_name"]
ORDER_WIDE_COLUMNS = (ORDER_WIDE_ORDER_COLUMNS + ORDER_WIDE_DETAIL_COLUMNS + ORDER_WIDE_DIM_COLUMNS
                      + ["split_feight_fee", "expire_time", "operate_time"])
PAYMENT_WIDE_COLUMNS = (["payment_id", "subject", "payment_type", "payment_create_time",
                         "callback_time", "order_create_time", "order_id", "order_status",
                         "province_id", "user_id", "total_amount", "activity_reduce_amount",
                         "coupon_reduce_amount", "original_total_amount", "feight_fee"]
                        + ORDER_WIDE_DETAIL_COLUMNS + ORDER_WIDE_DIM_COLUMNS + ["split_feight_fee"])

INTEGERS = sorted({name for fields in (ORDER_FIELDS, DETAIL_FIELDS, PAYMENT_FIELDS) for name, kind in fields if kind == "int"})

# Dimension lookups of the order wide table: name, dimension table, key column of the row.
DIMENSION_KEYS = [("user", "dim_user_info", "user_id"),
                  ("province", "dim_base_province", "province_id"),
                  ("sku", "dim_sku_info", "sku_id"),
                  ("spu", "dim_spu_info", "spu_id"),
                  ("category3", "dim_base_category3", "category3_id"),
                  ("trademark", "dim_base_trademark", "tm_id")]
LOOKUPS = tuple(name for name, _, _ in DIMENSION_KEYS)


# ---- typed parsing -----------------------------------------------------------------------

def _integer(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(r"^-?[0-9]+\z")), text.try_cast("bigint"))


def _money(text: Column) -> Column:
    wide = text.try_cast("decimal(38,18)")
    money = text.try_cast(MONEY)
    plain = F.regexp_like(text, F.lit(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"))
    return F.when(plain & wide.isNotNull() & money.isNotNull() & (wide == money), money)


def mistyped(text: Column, doc: Column) -> Column:
    """Names of the integer fields of an image that hold a fraction (33.0) or a signed text ("-5"); mostly null.

    Once an image is a map of texts, these look like integers.  The types are only read where the
    image's own text can hold such a value.
    """
    suspect = F.regexp_like(text, F.lit(r'"(' + "|".join(INTEGERS) + r')"\s*:\s*("-|-?[0-9]+[.eE])'))

    def wrong(name: str) -> Column:
        kind = J.type_name(J.node(doc, name))
        signed = (kind == "STRING") & F.startswith(J.text(doc, name), F.lit("-"))
        return F.when(signed | F.regexp_like(kind, F.lit("^(DECIMAL|DOUBLE|FLOAT)")), name)
    return F.when(suspect, F.array_compact(F.array(*map(wrong, INTEGERS))))


def _typed(image: Column, fields: list[tuple[str, str]], wrong: Column) -> tuple[list[Column], Column, Column]:
    """The typed fields of an image, its create_ts, and the sorted names of the fields at fault.

    ``wrong`` names integer fields that are no integers whatever their text.
    """
    cols, bad = [], []
    create_ts = datetime_text_to_ms(image.getItem("create_time"))
    for name, kind in fields:
        raw = image.getItem(name)
        whole = F.when(~F.coalesce(F.array_contains(wrong, name), F.lit(False)), _integer(raw))
        typed = whole if kind == "int" else _money(raw) if kind == "money" else raw
        cols.append(typed.alias(name))
        if name == "create_time":
            bad.append(F.when(create_ts.isNull(), name))
        elif name == "id":
            bad.append(F.when(typed.isNull(), name))
        elif kind != "text":
            bad.append(F.when(raw.isNotNull() & typed.isNull(), name))
    return cols, create_ts, F.array_sort(F.array_compact(F.array(*bad)))


def _known_mistyped(env: DataFrame) -> Column:
    """The column ``mistyped`` of envelopes, or null where they have none."""
    return F.col("mistyped") if "mistyped" in env.columns else F.lit(None).cast("array<string>")


def parse_facts(env: DataFrame, table: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of one fact table with ``create_ts`` and ``bad_fields``.

    Reads the after image of insert envelopes.  ``bad_fields`` lists the fields that are missing
    (id, create_time) or fail their type; it is empty on valid rows.  ``env`` may carry the column
    ``mistyped`` (see :func:`mistyped`).  A commit time ``commit_ms`` is passed on.
    """
    commit = [c for c in env.columns if c == "commit_ms"]
    wrong = _known_mistyped(env)
    # the image leaves a one-row generator: a filter on the fields then cannot copy its making into each of them
    rows = (env.filter((F.col("table_name") == table) & (F.col("type") == "insert"))
            .select("seq", *commit, wrong.alias("mistyped"), F.inline(F.array(F.struct(F.col("after").alias("after"))))))
    cols, create_ts, bad_fields = _typed(F.col("after"), fields, F.col("mistyped"))
    return rows.select("seq", *commit, *cols, create_ts.alias("create_ts"), bad_fields.alias("bad_fields"))


def valid_facts(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("bad_fields") == 0).drop("bad_fields")


FACT_FIELDS = {"order_info": ORDER_FIELDS, "order_detail": DETAIL_FIELDS, "payment_info": PAYMENT_FIELDS}


def dirty_facts(env: DataFrame) -> DataFrame:
    """Orders, lines and payments that cannot be typed: seq, table_name, bad_fields, after.

    ``env`` also carries ``after_text``, the image as it was delivered, and may carry ``mistyped``.  The text is
    returned unchanged as ``after``, so that a fact can be mended and replayed.
    """
    # the image and its faults leave one-row generators, so that each is made once for a fact
    images = (env.filter(F.col("type") == "insert")
              .select("seq", "table_name", "after_text", _known_mistyped(env).alias("mistyped"),
                      F.inline(F.array(F.struct(F.col("after").alias("image"))))))
    bad_fields = F.coalesce(*[F.when(F.col("table_name") == table, _typed(F.col("image"), fields, F.col("mistyped"))[2])
                              for table, fields in FACT_FIELDS.items()])
    return (images.select("seq", "table_name", F.inline(F.array(F.struct(bad_fields.alias("bad_fields")))), F.col("after_text").alias("after"))
            .filter(F.size("bad_fields") > 0))


def status_updates(env: DataFrame) -> DataFrame:
    """Typed status updates of orders: one row per update envelope of ``order_info``.

    Updates without an integer id, or with an operate_time that is no ``yyyy-MM-dd HH:mm:ss`` time,
    are left out.
    """
    after, before = F.col("after"), F.col("before")
    operated = after.getItem("operate_time")
    return (env.filter((F.col("table_name") == "order_info") & (F.col("type") == "update"))
            .select("seq", _integer(after.getItem("id")).alias("order_id"), before.getItem("order_status").alias("old_status"),
                    after.getItem("order_status").alias("new_status"), operated.alias("operate_time"),
                    datetime_text_to_ms(operated).alias("operate_ts"))
            .filter("order_id IS NOT NULL AND (operate_time IS NULL OR operate_ts IS NOT NULL)"))


def order_standings(env: DataFrame) -> DataFrame:
    """What each change of ``order_info`` leaves of its order: seq, order_id, gone, province_id, order_status, amount.

    ``env`` carries ``mistyped`` and ``mistyped_before`` for its two images.  Changes without a valid id are
    left out; other invalid values are null.
    """
    gone = F.col("type") == "delete"
    bad = F.when(gone, F.col("mistyped_before")).otherwise(F.col("mistyped"))
    rows = env.select("seq", gone.alias("gone"), F.inline(F.array(F.struct(
        F.when(gone, F.col("before")).otherwise(F.col("after")).alias("image"), bad.alias("bad")))))
    whole = lambda name: F.when(~F.coalesce(F.array_contains("bad", name), F.lit(False)), _integer(F.col("image")[name]))
    return (rows.select("seq", whole("id").alias("order_id"), "gone", whole("province_id").alias("province_id"),
                        F.col("image")["order_status"].alias("order_status"), _money(F.col("image")["total_amount"]).alias("amount"))
            .filter(F.col("order_id").isNotNull()))


STATUS_TIMES = {"paid_time": "1002", "cancelled_time": "1003", "finished_time": "1004"}


def order_lifecycle(env: DataFrame) -> DataFrame:
    """One row per order: its current status, and when it was created, paid, cancelled and finished.

    ``env`` holds insert and update envelopes of ``order_info``; images without an integer id are
    skipped.  Times stay text.  ``pay_seconds`` is null unless both times are real times.
    """
    after = F.col("after")
    images = env.select("seq", _integer(after.getItem("id")).alias("order_id"),
                        *[after.getItem(c).alias(c) for c in ("order_status", "create_time", "operate_time")])
    reached = [F.min_by("operate_time", F.when(F.col("order_status") == status, F.col("seq"))).alias(name)
               for name, status in STATUS_TIMES.items()]
    seconds = (datetime_text_to_ms(F.col("paid_time")) - datetime_text_to_ms(F.col("create_time"))) / 1000
    return (images.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max_by(F.struct("order_status", "create_time"), "seq").alias("last"), *reached,
                 F.count(F.lit(1)).alias("changes"))
            .select("order_id", "last.*", *STATUS_TIMES, "changes")
            .withColumn("pay_seconds", seconds.cast("long")))


def list_prices(env: DataFrame) -> DataFrame:
    """seq, sku_id, list_price of every after image of ``sku_info`` that has a valid id and price."""
    after = F.col("after")
    return (env.select("seq", _integer(after.getItem("id")).alias("sku_id"), _money(after.getItem("price")).alias("list_price"))
            .filter("sku_id IS NOT NULL AND list_price IS NOT NULL"))


def paid_updates(env: DataFrame) -> DataFrame:
    """seq, order_id of the updates that mark an order as paid."""
    after = F.col("after")
    return (env.filter((F.col("type") == "update") & (after.getItem("order_status") == STATUS_TIMES["paid_time"]))
            .select("seq", _integer(after.getItem("id")).alias("order_id")))


CART_FIELDS = [("id", "int"), ("user_id", "int"), ("create_time", "time")]


def valid_carts(env: DataFrame) -> DataFrame:
    """Carts with a valid id and create_time, and a valid or no user."""
    return valid_facts(parse_facts(env, "cart_info", CART_FIELDS))


SKU_EVENTS = {"cart_info": "carts", "favor_info": "favors", "comment_info": "comments"}


def sku_events(env: DataFrame) -> DataFrame:
    """stat_date, sku_id, kind of the carts, favourites and comments inserted for a SKU."""
    after, kinds = F.col("after"), F.create_map(*[F.lit(x) for pair in SKU_EVENTS.items() for x in pair])
    created = utc_date_of_ms(datetime_text_to_ms(after.getItem("create_time")))
    return (env.filter((F.col("type") == "insert") & F.col("table_name").isin(*SKU_EVENTS))
            .select(created.alias("stat_date"), _integer(after.getItem("sku_id")).alias("sku_id"),
                    kinds[F.col("table_name")].alias("kind"))
            .filter("stat_date IS NOT NULL AND sku_id IS NOT NULL"))


def parse_orders(env: DataFrame) -> DataFrame:
    """Order rows with create_date (yyyy-MM-dd) and create_hour (HH) cut from create_time."""
    p = parse_facts(env, "order_info", ORDER_FIELDS)
    return (p.withColumn("create_date", F.substring("create_time", 1, 10))
            .withColumn("create_hour", F.substring("create_time", 12, 2)))


def parse_details(env: DataFrame) -> DataFrame:
    return parse_facts(env, "order_detail", DETAIL_FIELDS)


def parse_payments(env: DataFrame) -> DataFrame:
    return parse_facts(env, "payment_info", PAYMENT_FIELDS)


ORDER_PARSE_COLUMNS = (["seq"] + [n for n, _ in ORDER_FIELDS] + ["create_date", "create_hour", "create_ts"])
DETAIL_PARSE_COLUMNS = ["seq"] + [n for n, _ in DETAIL_FIELDS] + ["create_ts"]
PAYMENT_PARSE_COLUMNS = ["seq"] + [n for n, _ in PAYMENT_FIELDS] + ["create_ts"]


# ---- the two-second join -------------------------------------------------------------------

def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), "order_status", "create_time",
                         "create_date", "create_hour", "province_id", "user_id", "total_amount",
                         "activity_reduce_amount", "coupon_reduce_amount",
                         "original_total_amount", "feight_fee", F.col("create_ts").alias("order_ts"),
                         *([F.col("seq").alias("order_seq"), F.col("commit_ms").alias("order_ms")] if "commit_ms" in orders.columns else []))


def _detail_side(details: DataFrame) -> DataFrame:
    return details.select(F.col("order_id").alias("d_order_id"), F.col("id").alias("detail_id"),
                          "sku_id", "sku_name", "order_price", "sku_num", "split_activity_amount",
                          "split_coupon_amount", "split_total_amount",
                          F.col("create_ts").alias("detail_ts"), F.col("seq").alias("detail_seq"),
                          *([F.col("commit_ms").alias("detail_ms")] if "commit_ms" in details.columns else []))


def interval_join(orders: DataFrame, details: DataFrame, lower_ms: int = ORDER_JOIN_LOWER_MS,
                  upper_ms: int = ORDER_JOIN_UPPER_MS) -> DataFrame:
    """Orders joined to detail lines created within [order + lower, order + upper] ms.

    An equi-join on the order id with the time bound as a residual condition: both sides
    hash-partition on the order id, which is unique per order, so no key is hot.
    Keeps ``order_ts``, ``detail_ts`` and ``detail_seq`` for later steps.  Where both sides have a commit time,
    ``order_seq`` is kept as well, and ``done_ms`` is the later of the two.
    """
    o = _order_side(orders)
    d = _detail_side(details)
    cond = ((o.order_id == d.d_order_id)
            & d.detail_ts.between(o.order_ts + F.lit(lower_ms), o.order_ts + F.lit(upper_ms)))
    joined = o.join(d, cond, "inner").drop("d_order_id")
    if "order_ms" not in joined.columns:
        return joined
    return joined.withColumn("done_ms", F.greatest("order_ms", "detail_ms")).drop("order_ms", "detail_ms")


def join_misses(orders: DataFrame, details: DataFrame, lower_ms: int = ORDER_JOIN_LOWER_MS,
                upper_ms: int = ORDER_JOIN_UPPER_MS) -> DataFrame:
    """Detail lines without an order in the window: 'no_order' or 'outside_window'."""
    o = orders.select(F.col("id").alias("o_id"), F.col("create_ts").alias("order_ts"))
    d = details.select("seq", F.col("id").alias("detail_id"), "order_id",
                       F.col("create_ts").alias("detail_ts"))
    j = d.join(o, d.order_id == o.o_id, "left").withColumn(
        "in_window", d.detail_ts.between(o.order_ts + F.lit(lower_ms), o.order_ts + F.lit(upper_ms)))
    per = j.groupBy("seq", "detail_id", "order_id").agg(
        F.max(F.col("o_id").isNotNull()).alias("has_order"),
        F.max(F.coalesce(F.col("in_window"), F.lit(False))).alias("joined"))
    return per.filter(~F.col("joined")).select(
        "seq", "detail_id", "order_id",
        F.when(F.col("has_order"), "outside_window").otherwise("no_order").alias("reason"))


# ---- enrichment ------------------------------------------------------------------------------

def dim_lookup(df: DataFrame, cells: DataFrame, sink_table: str, key: str,
               mapping: dict[str, str], found: str | None = None) -> DataFrame:
    """Look up the current row of one dimension by ``string(key) = pk``.

    ``mapping`` names output columns and the dimension columns they take; a miss or a
    null key gives nulls, and ``found`` (if given) names a flag column for hits.  This is
    the extension point for adding a lookup: a key column and the columns to copy.
    """
    dim = dim_frame(cells, sink_table, sorted(set(mapping.values())))
    prefix = found or f"_{sink_table}"
    out = _lookup(df, dim, key, prefix)
    for target, source in mapping.items():
        out = out.withColumn(target, F.col(f"{prefix}__{source}"))
    out = out.drop(*[c for c in out.columns if c.startswith(f"{prefix}__")])
    return out if found else out.drop(f"{prefix}_found")


def _lookup(df: DataFrame, dim: DataFrame | list[str], key: str, prefix: str) -> DataFrame:
    """Left join of a dimension on ``string(key) = pk``; adds ``<prefix>_found``.

    In place of a dimension that is not wanted stand the names of its columns, which stay null.
    """
    if isinstance(dim, list):
        nothing = F.lit(None).cast("string")
        return df.withColumns({f"{prefix}__{c}": nothing for c in dim} | {f"{prefix}_found": F.lit(False)})
    d = dim.withColumnRenamed("pk", f"{prefix}_pk")
    for c in dim.columns:
        if c != "pk":
            d = d.withColumnRenamed(c, f"{prefix}__{c}")
    d = d.withColumn(f"{prefix}_found", F.lit(True))
    joined = df.join(d, F.col(key).cast("string") == F.col(f"{prefix}_pk"), "left")
    return joined.withColumn(f"{prefix}_found", F.coalesce(F.col(f"{prefix}_found"), F.lit(False))) \
        .drop(f"{prefix}_pk")


def enrich(joined: DataFrame, cells: DataFrame | None, as_of_ms: int = DEFAULT_AGE_AS_OF_MS,
           rows: DataFrame | None = None, lookups: tuple[str, ...] = LOOKUPS, find=None) -> DataFrame:
    """Add the twelve dimension columns and ``*_found`` flags to joined order lines.

    Lookups read the current dimension state.  The SKU lookup runs first: its row replaces
    the line's sku_name and gives the SPU, trademark and category keys.  Small dimensions
    become broadcasts once adaptive execution has seen their size; users and SKUs can be
    large and skewed (one buyer or one SKU on many lines), which the skew-join split handles.
    Pass ``rows`` (from :func:`dim_rows`, ideally cut from lineage) to share one
    aggregation among the six lookups; otherwise each pivots ``cells`` itself.  ``lookups`` names
    the dimensions wanted; the columns of the others are null and their tables are not read.
    ``find(df, table, columns, key, prefix)`` replaces the lookup itself: it adds ``<prefix>__<column>`` and
    ``<prefix>_found``.
    """
    if rows is not None:
        read = lambda table, cols: dim_frame_from_rows(rows, table, cols)
    else:
        read = lambda table, cols: dim_frame(cells, table, cols)
    wanted = {table for name, table, _ in DIMENSION_KEYS if name in lookups}
    frame = lambda table, cols: read(table, cols) if table in wanted else cols
    find = find or (lambda df, table, cols, key, prefix: _lookup(df, frame(table, cols), key, prefix))

    df = find(joined, "dim_user_info", ["gender", "birthday"], "user_id", "user")
    birth_ms = date_or_datetime_to_ms(F.col("user__birthday"))
    df = (df.withColumn("user_age", whole_years_between(birth_ms, F.lit(as_of_ms)))
          .withColumn("user_gender", F.col("user__gender")))
    df = find(df, "dim_base_province", ["name", "area_code", "iso_code", "iso_3166_2"], "province_id", "province")
    df = (df.withColumn("province_name", F.col("province__name"))
          .withColumn("province_area_code", F.col("province__area_code"))
          .withColumn("province_iso_code", F.col("province__iso_code"))
          .withColumn("province_3166_2_code", F.col("province__iso_3166_2")))
    df = find(df, "dim_sku_info", ["sku_name", "spu_id", "tm_id", "category3_id"], "sku_id", "sku")
    df = (df.withColumn("sku_name", F.when(F.col("sku_found"), F.col("sku__sku_name"))
                        .otherwise(F.col("sku_name")))
          .withColumn("spu_id", _integer(F.col("sku__spu_id")))
          .withColumn("tm_id", _integer(F.col("sku__tm_id")))
          .withColumn("category3_id", _integer(F.col("sku__category3_id"))))
    df = find(df, "dim_spu_info", ["spu_name"], "spu_id", "spu").withColumn("spu_name", F.col("spu__spu_name"))
    df = find(df, "dim_base_category3", ["name"], "category3_id", "category3").withColumn("category3_name", F.col("category3__name"))
    df = find(df, "dim_base_trademark", ["tm_name"], "tm_id", "trademark").withColumn("tm_name", F.col("trademark__tm_name"))
    df = (df.withColumn("split_feight_fee", F.lit(None).cast(MONEY))
          .withColumn("expire_time", F.lit(None).cast("string"))
          .withColumn("operate_time", F.lit(None).cast("string")))
    return df.drop(*[c for c in df.columns if "__" in c])


def order_wide_rows(orders: DataFrame, details: DataFrame, cells: DataFrame | None,
                    as_of_ms: int = DEFAULT_AGE_AS_OF_MS, rows: DataFrame | None = None,
                    lookups: tuple[str, ...] = LOOKUPS) -> DataFrame:
    """Order wide rows with internal columns (order_ts, detail_seq, *_found) kept."""
    return enrich(interval_join(orders, details), cells, as_of_ms, rows, lookups)


def order_wide(rows: DataFrame) -> DataFrame:
    return rows.select(*ORDER_WIDE_COLUMNS)


def lookup_misses(rows: DataFrame) -> DataFrame:
    """Per dimension: wide rows whose key is null, and rows whose key finds no row."""
    stats = []
    for name, _, key in DIMENSION_KEYS:
        stats.append(F.sum(F.col(key).isNull().cast("bigint")).alias(f"{name}_null"))
        stats.append(F.sum((F.col(key).isNotNull() & ~F.col(f"{name}_found")).cast("bigint"))
                     .alias(f"{name}_miss"))
    agg = rows.agg(*stats)
    per_dim = F.array(*[F.struct(F.lit(name).alias("dimension"),
                                 F.coalesce(F.col(f"{name}_null"), F.lit(0)).alias("null_keys"),
                                 F.coalesce(F.col(f"{name}_miss"), F.lit(0)).alias("misses"))
                        for name, _, _ in DIMENSION_KEYS])
    return agg.select(F.inline(per_dim))


def payment_wide(payments: DataFrame, wide_rows: DataFrame,
                 within_ms: int = PAYMENT_WITHIN_MS) -> DataFrame:
    """Payments joined to wide rows of their order created 0..within_ms before the payment.

    The payment's order_id, user_id and total_amount win over the order's.
    """
    p = payments.select(F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
                        F.col("user_id").alias("p_user_id"), "subject", "payment_type",
                        F.col("total_amount").alias("p_total_amount"),
                        F.col("create_time").alias("payment_create_time"), "callback_time",
                        F.col("create_ts").alias("payment_ts"))
    w = wide_rows.withColumn("order_create_time", F.col("create_time"))
    cond = ((w.order_id == p.p_order_id)
            & p.payment_ts.between(w.order_ts, w.order_ts + F.lit(within_ms)))
    j = w.join(p, cond, "inner")
    j = (j.withColumn("order_id", F.col("p_order_id")).withColumn("user_id", F.col("p_user_id"))
         .withColumn("total_amount", F.col("p_total_amount")))
    return j.select(*PAYMENT_WIDE_COLUMNS)


def merge_wide(a: DataFrame, b: DataFrame, key: str = "detail_id") -> DataFrame:
    """Fill null fields of each row of ``a`` from the row of ``b`` with the same detail.

    Every column but the key is merged with ``coalesce(a, b)``; rows of ``a`` without a
    partner stay as they are.
    """
    cols = [c for c in a.columns if c != key]
    bb = b.select(F.col(key).alias("_b_key"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    j = a.join(bb, a[key] == bb["_b_key"], "left")
    return j.select(key, *[F.coalesce(a[c], F.col(f"_b_{c}")).alias(c) for c in cols]).select(*a.columns)


def status_changes(env: DataFrame) -> DataFrame:
    """Order status transitions from update envelopes of ``order_info``.

    One row per update whose order_status differs between the before and after images:
    seq, order_id, old_status, new_status, operate_time (text), ts_ms.  Rows whose id is not
    an integer are left out.
    """
    rows = env.filter((F.col("table_name") == "order_info") & (F.col("type") == "update"))
    old = F.col("before").getItem("order_status")
    new = F.col("after").getItem("order_status")
    order_id = _integer(F.coalesce(F.col("after").getItem("id"), F.col("before").getItem("id")))
    return (rows.filter(~old.eqNullSafe(new))
            .select("seq", order_id.alias("order_id"), old.alias("old_status"), new.alias("new_status"),
                    F.col("after").getItem("operate_time").alias("operate_time"), "ts_ms")
            .filter(F.col("order_id").isNotNull()))
