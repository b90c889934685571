"""Routing of change envelopes by the rule table ``table_process``.

A rule is keyed by (source_table, operate_type) and names a sink type and a sink table.
Type 'kafka' sends the whole after image to the topic named by the sink table (a fact);
'hbase' upserts the image, cut to ``sink_columns``, into a dimension table; any other sink
type, or no rule, leaves the change unrouted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.cdc import drop_deletes

RULE_FIELDS = ("source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
               "primary_key", "sink_extend")
ROUTE_COLUMNS = ("seq", "table_name", "type", "route", "sink_table", "columns")
DEFAULT_KEY = "id"


def _key_events(rule_env: DataFrame) -> DataFrame:
    """Each rule change as set/remove events on rule keys: seq, ts_ms, key parts, action, rule."""
    after_key = F.struct(F.col("after").getItem("source_table").alias("source_table"),
                         F.col("after").getItem("operate_type").alias("operate_type"))
    before_key = F.struct(F.col("before").getItem("source_table").alias("source_table"),
                          F.col("before").getItem("operate_type").alias("operate_type"))
    event = lambda key, action: F.struct(key.alias("key"), F.lit(action).alias("action"))
    set_event = event(after_key, "set")
    remove_before = event(before_key, "remove")
    events = (F.when(F.col("type") == "insert", F.array(set_event))
              .when((F.col("type") == "update") & ~before_key.eqNullSafe(after_key),
                    F.array(remove_before, set_event))
              .when(F.col("type") == "update", F.array(set_event))
              .when(F.col("type") == "delete", F.array(remove_before)))
    out = rule_env.select("seq", "ts_ms", "after", F.explode(events).alias("e"))
    return (out.select("seq", "ts_ms", "e.key.source_table", "e.key.operate_type", "e.action",
                       F.when(F.col("e.action") == "set", F.col("after")).alias("rule"))
            .filter(F.col("source_table").isNotNull() & F.col("operate_type").isNotNull()))


def _rule_columns(rule: Column) -> list[Column]:
    pk = rule.getItem("primary_key")
    return [rule.getItem("sink_type").alias("sink_type"),
            rule.getItem("sink_table").alias("sink_table"),
            rule.getItem("sink_columns").alias("sink_columns"),
            F.when(F.coalesce(pk, F.lit("")) == "", F.lit(DEFAULT_KEY)).otherwise(pk).alias("primary_key"),
            rule.getItem("sink_extend").alias("sink_extend")]


def latest_rules(rule_env: DataFrame) -> DataFrame:
    """Live rules after the whole rule feed: one row per key, with the seq that set it."""
    events = _key_events(rule_env)
    last = (events.groupBy("source_table", "operate_type")
            .agg(F.max_by(F.struct("seq", "action", "rule"), F.col("seq")).alias("last"))
            .filter(F.col("last.action") == "set"))
    return last.select("source_table", "operate_type", *_rule_columns(F.col("last.rule")),
                       F.col("last.seq").alias("seq"))


def rule_versions(rule_env: DataFrame) -> DataFrame:
    """Rule state per key over commit time: valid_from (inclusive) to valid_to (exclusive).

    A removal is a version with a null sink_type.  Events with equal ts_ms apply in seq
    order, so earlier ones get an empty interval.
    """
    events = _key_events(rule_env)
    w = Window.partitionBy("source_table", "operate_type").orderBy("ts_ms", "seq")
    return (events.withColumn("valid_to", F.lead("ts_ms").over(w))
            .select("source_table", "operate_type", F.col("ts_ms").alias("valid_from"), "valid_to",
                    "action", *_rule_columns(F.col("rule"))))


def sink_column_list(sink_columns: Column) -> Column:
    """Names in a comma-separated list, exact text, empty names dropped."""
    return F.array_remove(F.split(F.coalesce(sink_columns, F.lit("")), ",", -1), "")


def project_image(after: Column, sink_columns: Column) -> Column:
    names = sink_column_list(sink_columns)
    return F.map_filter(after, lambda k, v: F.array_contains(names, k))


def _finish_route(joined: DataFrame) -> DataFrame:
    route = (F.when(F.col("sink_type") == "kafka", "fact")
             .when(F.col("sink_type") == "hbase", "dim")
             .otherwise("unrouted"))
    routed = joined.withColumn("route", route)
    payload = F.when(F.col("route") == "dim",
                     project_image(F.col("after"), F.col("sink_columns"))).otherwise(F.col("after"))
    reason = F.when(F.col("route") == "unrouted",
                    F.when(F.col("has_rule").isNull(), "no_rule").otherwise("unsupported_sink"))
    return (routed
            .withColumn("payload", payload)
            .withColumn("columns", F.array_sort(F.map_keys(F.col("payload"))))
            .withColumn("reason", reason)
            .withColumn("sink_table", F.when(F.col("route") != "unrouted", F.col("sink_table")))
            .drop("has_rule"))


def route_changes(env: DataFrame, rules: DataFrame) -> DataFrame:
    """Route non-delete envelopes by the live rules.

    Output: the envelope plus route, sink_table, sink_columns, primary_key, payload
    (after image, cut to sink_columns on dimension routes), columns (sorted payload keys)
    and reason (for unrouted rows).  The rule table is a handful of rows per source table,
    so the planner broadcasts it and the change feed is never shuffled here.
    """
    kept = drop_deletes(env)
    r = rules.select(F.col("source_table").alias("table_name"), F.col("operate_type").alias("type"),
                     "sink_type", "sink_table", "sink_columns", "primary_key", F.lit(True).alias("has_rule"))
    return _finish_route(kept.join(r, ["table_name", "type"], "left"))


def route_changes_as_of(env: DataFrame, rule_env: DataFrame) -> DataFrame:
    """Route each change by the rules in force at its commit time (rule changes first on ties).

    The version table has one row per rule change; each change probes the versions of its
    own key and keeps the one whose interval holds its ts_ms, so every change joins at most
    one version and the feed is not shuffled.
    """
    versions = rule_versions(rule_env).filter(F.col("action") == "set").select(
        F.col("source_table").alias("v_table"), F.col("operate_type").alias("v_type"),
        "valid_from", "valid_to", "sink_type", "sink_table", "sink_columns", "primary_key",
        F.lit(True).alias("has_rule"))
    kept = drop_deletes(env)
    cond = ((kept.table_name == versions.v_table) & (kept.type == versions.v_type)
            & (kept.ts_ms >= versions.valid_from)
            & (versions.valid_to.isNull() | (kept.ts_ms < versions.valid_to)))
    joined = kept.join(versions, cond, "left").drop("v_table", "v_type", "valid_from", "valid_to")
    return _finish_route(joined)


def route_table(routed: DataFrame) -> DataFrame:
    return routed.select(*ROUTE_COLUMNS)


def fact_payloads(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == "fact").select("seq", "sink_table", "payload")


def dim_images(routed: DataFrame, with_time: bool = False) -> DataFrame:
    cols = ["seq", "sink_table", F.col("payload").alias("image"), "primary_key"]
    return routed.filter(F.col("route") == "dim").select(*cols, *(["ts_ms"] if with_time else []))


def unrouted(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == "unrouted").select("seq", "table_name", "type", "reason")


def dim_schemas(rules: DataFrame) -> DataFrame:
    """Columns of every dimension table: union of its rules' sink_columns, key flagged."""
    dims = rules.filter(F.col("sink_type") == "hbase")
    cols = dims.select("sink_table", "primary_key",
                       F.explode(sink_column_list(F.col("sink_columns"))).alias("column_name"))
    return (cols.groupBy("sink_table", "column_name")
            .agg(F.max(F.col("column_name") == F.col("primary_key")).alias("is_key")))


def dim_table_properties(rules: DataFrame) -> DataFrame:
    """Per dimension table: key column and the rule's ``sink_extend`` kept as a table property."""
    dims = rules.filter(F.col("sink_type") == "hbase")
    return dims.groupBy("sink_table").agg(F.max(F.struct("seq", "primary_key", "sink_extend")).alias("r")) \
        .select("sink_table", F.col("r.primary_key").alias("primary_key"),
                F.col("r.sink_extend").alias("sink_extend"))
