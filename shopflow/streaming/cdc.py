"""Streaming change ingestion, routing and dimension upserts.

Dimension tables are published as numbered versions: each micro-batch merges its cells into the
groups of keys that it touches and publishes them at once, so readers (``current_dims``) always see a
whole version, and a replayed batch finds itself published and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc, dims, orders, routing
from shopflow.sources import dim_store
from shopflow.sources.versions import Tables, part_names
from shopflow.streaming.positions import undelivered
from shopflow.streaming.sinks import write_batch_once


def envelope_sink(write, positions_dir: str, database: str | None = None, feed: tuple[str, ...] = ()):
    """``foreachBatch`` function that hands ``write(envelopes, batch_id)`` every change record once.

    Records that are delivered again are dropped, whatever their commit times, and one that is first
    delivered hours behind the others is kept; see :func:`undelivered` for ``feed``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        env = cdc.envelopes(cdc.classify_changes_once(undelivered(batch, positions_dir, batch_id, feed)))
        write(env if database is None else env.filter(F.col("database") == database), batch_id)
    return sink


# ---- versioned dimension tables ------------------------------------------------------------------

def current_dims(spark: SparkSession, dims_dir: str) -> DataFrame:
    """The latest published version of every dimension table, as cells."""
    tables = Tables(spark, dims_dir)
    if dim_store.CELLS not in tables.schemas:
        return spark.createDataFrame([], "sink_table string, pk string, column_name string, value string")
    return tables.read(dim_store.CELLS).select(*dims.CELL_COLUMNS)


def publish_dims(batch_cells: DataFrame, dims_dir: str, batch_id: int) -> bool:
    """Merge a batch's cells and publish them as one version of all dimension tables.

    Only the groups of keys that the batch touches are rewritten.  Returns False for a batch that the
    published version already holds.
    """
    tables = Tables(batch_cells.sparkSession, dims_dir)
    if batch_id <= tables.batch:
        return False
    cells = batch_cells.select("seq", *dims.CELL_COLUMNS).persist()
    try:
        dim_store.upsert(tables, cells)
        tables.publish(batch_id)
    finally:
        cells.unpersist()
    return True


def route_batch_sink(rules: DataFrame, out_dir: str):
    """Writer of the router: facts, unrouted, route rows and dimensions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = routing.route_changes(batch, rules).persist()
        try:
            write_batch_once(routing.fact_payloads(routed).withColumn("payload", F.to_json("payload")),
                             f"{out_dir}/facts", batch_id, "sink_table")
            write_batch_once(routing.unrouted(routed), f"{out_dir}/unrouted", batch_id)
            write_batch_once(routing.route_table(routed), f"{out_dir}/routes", batch_id)
            publish_dims(dims.change_cells(routing.dim_images(routed)), f"{out_dir}/dims", batch_id)
        finally:
            routed.unpersist()
    return write


def dim_batch_sink(rules: DataFrame, dims_dir: str):
    """Writer of envelopes that brings the dimension tables up to date."""
    def write(env: DataFrame, batch_id: int) -> None:
        publish_dims(dims.change_cells(routing.dim_images(routing.route_changes(env, rules))), dims_dir, batch_id)
    return write


def live_route_batch_sink(load_rule_envelopes, out_dir: str):
    """``foreachBatch`` router whose rules are re-read for every micro-batch.

    ``load_rule_envelopes()`` returns the rule feed as envelopes; each change is routed by
    the rules in force at its commit time, dimension tables are created when their rule
    first appears, and the outputs are published once per batch as in :func:`route_batch_sink`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rule_env = load_rule_envelopes()
        rules = routing.latest_rules(rule_env)
        dims.create_dim_tables(spark, routing.dim_schemas(rules), routing.dim_table_properties(rules),
                               f"{out_dir}/dim_tables")
        routed = routing.route_changes_as_of(batch, rule_env).persist()
        try:
            write_batch_once(routing.fact_payloads(routed).withColumn("payload", F.to_json("payload")),
                             f"{out_dir}/facts", batch_id, "sink_table")
            write_batch_once(routing.unrouted(routed), f"{out_dir}/unrouted", batch_id)
            write_batch_once(routing.route_table(routed), f"{out_dir}/routes", batch_id)
            publish_dims(dims.change_cells(routing.dim_images(routed)), f"{out_dir}/dims", batch_id)
        finally:
            routed.unpersist()
    return write


# ---- the order board ---------------------------------------------------------------------------------

BOARD = ["province_id", "order_status"]


def update_board(tables: Tables, standings: DataFrame, batch_id: int) -> None:
    """Bring the board of standing orders up to date with a batch of :func:`orders.order_standings`.

    An order leaves the group in which it was counted and joins that of its latest change, so a batch
    costs what it touches.  The last seq of every order is kept, deleted ones included: a change
    that comes twice, or after a later one, moves nothing.
    """
    if batch_id <= tables.batch:
        return
    columns = standings.columns
    latest = lambda rows: (rows.groupBy("order_id").agg(F.max_by(F.struct(*columns), "seq").alias("last")).select("last.*"))
    news = tables.write("order_news", latest(standings).withColumn("part", F.lit("last")), {"last"})
    groups = part_names(news.select(dim_store.key_group("order_id").alias("part")))
    held = tables.read("order_state", groups) if "order_state" in tables.schemas else news.limit(0)
    state = latest(held.unionByName(news)).withColumn("part", dim_store.key_group("order_id"))
    state = tables.write("order_state", state, groups)

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        moved = rows.join(news.select("order_id"), "order_id", "left_semi").filter("NOT gone")
        return moved.select(*BOARD, F.lit(sign).cast("long").alias("orders"), (F.coalesce("amount", F.lit(0)) * sign).cast("decimal(26,2)").alias("amount"))

    moves = counted(held, -1).unionByName(counted(state, 1))
    if "order_board" in tables.schemas:
        moves = moves.unionByName(tables.read("order_board"))
    board = moves.groupBy(*BOARD).agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(26,2)").alias("amount"))
    tables.write("order_board", board.filter("orders > 0").withColumn("part", F.lit("all")), {"all"})
    tables.publish(batch_id)


def board_batch_sink(board_dir: str, database: str):
    """``foreachBatch`` writer of the board from raw change records."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.filter((cdc.topic_part(1) == database) & (cdc.topic_part(2) == "order_info"))
        env = cdc.envelopes(cdc.classify_changes_once(changes), orders.mistyped(F.col("after"), F.col("after_doc")).alias("mistyped"),
                            orders.mistyped(F.col("before"), F.col("before_doc")).alias("mistyped_before"))
        update_board(Tables(batch.sparkSession, board_dir), orders.order_standings(env), batch_id)
    return write
