"""Order lines enriched live, with lookups that wait for dimension rows still on their way.

The order, its line and the dimension rows all come through one change topic.  A pair of an order and a
line asks the dimensions in turn; a lookup whose key is not there yet waits for it, up to a limit.  All
times are commit times, so the result does not depend on how the topic is cut into micro-batches: a
pair's lookups are worked out anew with every batch, and the pair is sent once the topic has passed
the end of its last lookup.  What a batch sends, what still waits and the dimension values that waiting
pairs may ask for become visible in one version, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import cdc, orders, routing
from shopflow.session import joins_by_measured_size
from shopflow.sources.dim_store import key_group
from shopflow.sources.versions import Tables, part_names
from shopflow.streaming.positions import undelivered

WIDE, TIMEOUTS = "dwm_order_wide", "lookup_timeouts"
HELD, NEWS, PROGRESS = "dim_held", "news", "progress"
WAIT_MS = {"user": 65_000, "province": 60_000, "sku": 60_000, "spu": 60_000, "category3": 60_000, "trademark": 60_000}
# how far behind the latest create_time of its feed a row may come
LATE_MS = 2_000
log = logging.getLogger(__name__)


def hold_values(tables: Tables, cells: DataFrame, passed_ms: int) -> None:
    """Add ``cells`` (``seq``, ``ts_ms`` and the columns of a cell) to the values held for lookups.

    A row of the table is a dimension row with its values in commit order.  Of the values set up to
    ``passed_ms``, which no lookup asks about any more, only the last of each column stays.
    """
    part = F.concat_ws(".", F.col("sink_table"), key_group("pk")).alias("part")
    columns = ["part", "pk", "column_name", "seq", "ts_ms", "value"]
    cells = cells.withColumn("part", part).select(*columns)
    touched = part_names(cells)
    if HELD in tables.schemas:
        held = tables.read(HELD, touched).select(F.concat_ws(".", "sink_table", key_group("pk")).alias("part"), "pk", F.inline("held"))
        cells = cells.unionByName(held.select(*columns))
    key = ["part", "pk", "column_name"]
    last = (cells.filter(F.col("ts_ms") <= passed_ms).groupBy(*key).agg(F.max(F.struct("seq", "ts_ms", "value")).alias("last"))
            .select(*key, "last.*"))
    values = F.sort_array(F.collect_list(F.struct("seq", "ts_ms", "column_name", "value")))
    rows = (cells.filter(F.col("ts_ms") > passed_ms).unionByName(last).groupBy("part", "pk")
            .agg(F.min("ts_ms").alias("first_ms"), values.alias("held")))
    tables.write(HELD, rows.withColumn("sink_table", F.substring_index("part", ".", 1)), touched)


def waiting_lookup(tables: Tables, wait_ms: dict[str, int]):
    """A lookup for :func:`orders.enrich` that starts at ``done_ms`` and moves it to the time of its answer.

    A null key is answered at once, a key that does not come within ``wait_ms`` with nulls at that limit.
    """
    def find(df: DataFrame, table: str, columns: list[str], key: str, prefix: str) -> DataFrame:
        parts = [p for p in tables.parts(HELD) if p.rsplit(".", 1)[0] == table]
        rows = tables.read(HELD, parts).select(*[F.col(c).alias(f"{prefix}__{c}") for c in ("pk", "first_ms", "held")])
        start, first = F.col("done_ms"), F.col(f"{prefix}__first_ms")
        limit = start + wait_ms[prefix]
        answered = F.when(F.col(key).isNull() | (first <= start), start).otherwise(F.least(first, limit))
        df = (df.join(rows, F.col(key).cast("string") == F.col(f"{prefix}__pk"), "left")
              .withColumns({f"{prefix}_found": F.coalesce(first <= limit, F.lit(False)), "done_ms": answered}))

        def value(column: str):
            known = F.filter(f"{prefix}__held", lambda v: (v["column_name"] == column) & (v["ts_ms"] <= F.col("done_ms")))
            return F.try_element_at(known, F.lit(-1))["value"]
        return df.withColumns({f"{prefix}__{c}": value(c) for c in columns}).drop(*rows.columns)
    return find


def _pairs(tables: Tables, env: DataFrame, ends: dict[str, int | None]) -> DataFrame:
    """Orders and lines that meet in this batch; keeps those that rows still to come may meet.

    ``ends`` holds the latest create_ts of each feed and is brought up to date.
    """
    sides = {}
    for name, parse in (("order_info", orders.parse_orders), ("order_detail", orders.parse_details)):
        new = tables.write(f"new_{name}", orders.valid_facts(parse(env)).withColumn("part", F.lit("new")), {"new"})
        old = tables.read(f"open_{name}") if f"open_{name}" in tables.schemas else new.limit(0)
        ends[name] = max((t for t in (ends[name], new.agg(F.max("create_ts")).first()[0]) if t is not None), default=None)
        sides[name] = old, new
    (old_orders, new_orders), (old_details, new_details) = sides["order_info"], sides["order_detail"]
    pairs = (orders.interval_join(new_orders, old_details.unionByName(new_details))
             .unionByName(orders.interval_join(old_orders, new_details)))
    reach = LATE_MS + orders.ORDER_JOIN_UPPER_MS
    for name, other in (("order_info", "order_detail"), ("order_detail", "order_info")):
        rows = sides[name][0].unionByName(sides[name][1])
        if ends[other] is not None:
            rows = rows.filter(F.col("create_ts") >= ends[other] - reach)
        tables.write(f"open_{name}", rows.withColumn("part", F.lit("open")), {"open"})
    return pairs


def enrich_arrived(tables: Tables, env: DataFrame, rules: DataFrame, batch_id: int, wait_ms: dict[str, int] = WAIT_MS) -> None:
    """Take in a batch of shop changes and send the order lines whose lookups have ended.

    ``env`` carries ``mistyped`` and ``commit_ms`` beside the columns of an envelope.  Sent lines are in the part
    ``sent`` of the wide table, the others, as they would be if nothing more came, in ``waiting``.
    """
    spark = env.sparkSession
    if batch_id <= tables.batch:
        return
    past = tables.read(PROGRESS).first() if PROGRESS in tables.schemas else None
    ends = {name: past[name] if past else None for name in ("order_info", "order_detail")}
    before = past.commit_ms if past else 0
    newest = env.agg(F.max("commit_ms")).first()[0]
    now = before if newest is None else max(before, newest)

    images = routing.dim_images(routing.route_changes(env, rules), with_time=True)
    asked = [table for _, table, _ in orders.DIMENSION_KEYS]
    keyed = images.filter(F.col("sink_table").isin(asked)).withColumn("pk", F.col("image")[F.col("primary_key")]).filter("pk IS NOT NULL")
    cells = keyed.select("seq", "ts_ms", "sink_table", "pk", F.explode("image").alias("column_name", "value"))
    hold_values(tables, cells, before - sum(wait_ms.values()) - 1)

    pairs = _pairs(tables, env, ends)
    pairs = pairs.withColumn("pair", F.struct("*"))
    if WIDE in tables.schemas:
        pairs = pairs.unionByName(tables.read(WIDE, {"waiting"}).select("pair.*", "pair"))
    sent = F.col("done_ms") < now  # changes of the latest moment may still follow
    found = [f"{name}_found" for name in orders.LOOKUPS]
    wide = (orders.enrich(pairs, None, find=waiting_lookup(tables, wait_ms))
            .select("order_seq", "detail_seq", *orders.ORDER_WIDE_COLUMNS, "done_ms", *found, F.when(~sent, F.col("pair")).alias("pair"),
                    F.when(sent, "sent").otherwise("waiting").alias("part")))
    done = tables.write(WIDE, wide, {"waiting"}).filter("pair IS NULL")
    missed = orders.lookup_misses(done).filter("misses > 0").select(F.lit(batch_id).alias("batch"), "dimension", F.col("misses").alias("timed_out"))
    for row in tables.write(TIMEOUTS, missed.withColumn("part", F.lit("all"))).collect():  # at most one row per dimension
        log.info("batch %d: %d lookups of %s timed out", batch_id, row.timed_out, row.dimension)
    tables.write(PROGRESS, spark.createDataFrame([(now, ends["order_info"], ends["order_detail"], "last")],
                                                 "commit_ms long, order_info long, order_detail long, part string"), {"last"})
    tables.publish(batch_id)


def waiting_batch_sink(out_dir: str, positions_dir: str, rules: DataFrame, database: str, wait_ms: dict[str, int] = WAIT_MS):
    """``foreachBatch`` writer of :func:`enrich_arrived` from raw change records, each taken once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = cdc.classify_changes_once(undelivered(batch, positions_dir, batch_id))
        env = cdc.envelopes(changes, orders.mistyped(F.col("after"), F.col("after_doc")).alias("mistyped"), F.col("ts_ms").alias("commit_ms"))
        tables = Tables(batch.sparkSession, out_dir)
        # written once: the steps of a batch then read plain columns instead of parsing and planning it again
        news = tables.write(NEWS, env.filter(F.col("database") == database).withColumn("part", F.lit("news")), {"news"})
        with joins_by_measured_size(batch.sparkSession):
            enrich_arrived(tables, news, rules, batch_id, wait_ms)
    return write
