"""Messages of a broker have the shape of the raw tables, and results the shape of messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.operators import cdc
from shopflow.plans import batch
from shopflow.sources import broker

NOW = dt.datetime(2026, 6, 1)
MESSAGE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def test_log_messages_are_log_lines(spark):
    rows = spark.createDataFrame([("log", 0, 5, NOW, b"{}"), ("log", 1, 5, NOW, None)], MESSAGE)
    found = broker.log_lines(rows).collect()
    assert [(r.arrived_at, r.line) for r in found] == [(NOW, "{}"), (NOW, None)]
    assert len({r.seq for r in found}) == 2


def test_change_messages_become_envelopes_or_are_quarantined(spark):
    change = json.dumps({"op": "u", "ts_ms": 7, "before": {"id": 1, "n": "a"}, "after": {"id": 1, "n": None}}).encode()
    rows = spark.createDataFrame([("srv.shop.t", 0, 1, NOW, change), ("srv.shop.t", 0, 2, NOW, b"{broken")], MESSAGE)
    records = broker.change_records(rows)
    (env,) = cdc.change_envelopes(records).collect()
    assert (env.table_name, env.type, env.ts_ms, env.before, env.after) == (
        "t", "update", 7, {"id": "1", "n": "a"}, {"id": "1", "n": None})
    assert [r.seq for r in cdc.change_quarantine(cdc.classify_changes(records)).collect()] == [2]


def test_reader_starts_at_the_first_message_and_skips_none():
    options = broker.reader_options("host:9092", "log", 1000)
    assert (options["startingOffsets"], options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == ("earliest", "true", "1000")


def test_each_fact_is_one_message_to_its_own_topic(spark, odd_dir):
    sent = batch.message_broker_io(spark, odd_dir)
    assert sent.columns == ["topic", "key", "value"]
    per_topic = lambda df, name: {tuple(r) for r in df.groupBy(name).agg(F.count(F.lit(1))).collect()}
    assert per_topic(sent, "topic") == per_topic(batch.cdc_route_facts(spark, odd_dir), "sink_table")
