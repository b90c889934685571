"""Lookups that wait for their dimension rows, against the same rules applied to one line at a time."""

from collections import defaultdict

import pytest

from shopflow.operators import orders, routing
from shopflow.plans import batch
from shopflow.sources.versions import Tables
from shopflow.streaming.lookups import HELD, WAIT_MS, hold_values, waiting_lookup


def expected(spark, folder):
    """Every pair of an order and a line, enriched by walking through the history of each dimension row."""
    history = defaultdict(list)
    routed = routing.dim_images(batch.routed_changes(spark, folder), with_time=True)
    for r in sorted(routed.collect(), key=lambda r: r.seq):
        if r.image.get(r.primary_key) is not None:
            history[r.sink_table, r.image[r.primary_key]].append((r.ts_ms, r.image))

    def look_up(table, wait, key, start):
        images = history.get((table, str(key)), [])
        if key is None:
            return None, start
        if not images or images[0][0] > start + wait:
            return None, start + wait
        end, row = max(start, images[0][0]), {}
        for at, image in images:
            if at <= end:
                row.update(image)
        return row, end

    times = {r.seq: r.ts_ms for r in batch.shop_envelopes(spark, folder).select("seq", "ts_ms").collect()}
    found = {}
    lines = defaultdict(list)
    for d in batch.valid_details(spark, folder).collect():
        lines[d.order_id].append(d)
    for o in batch.valid_orders(spark, folder).collect():
        for d in lines[o.id]:
            if abs(o.create_ts - d.create_ts) > 2000:
                continue
            at = max(times[o.seq], times[d.seq])
            rows = {}
            keys = {"user": o.user_id, "province": o.province_id, "sku": d.sku_id}
            for name, table, column in orders.DIMENSION_KEYS:  # the last three keys are columns of the SKU row
                key = keys[name] if name in keys else (rows["sku"] or {}).get(column)
                rows[name], at = look_up(table, WAIT_MS[name], key, at)
            value = lambda name, column: (rows[name] or {}).get(column)
            found[o.seq, d.seq] = (o.id, d.id, value("user", "gender"), value("province", "name"),
                                   value("sku", "sku_name") if rows["sku"] is not None else d.sku_name, value("spu", "spu_name"),
                                   value("category3", "name"), value("trademark", "tm_name"), at)
    return found


def late(times):
    """The seqs of one feed that come more than two seconds behind an earlier row."""
    out, newest = set(), None
    for seq, at in sorted(times.items()):
        if newest is not None and at < newest - 2000:
            out.add(seq)
        newest = at if newest is None else max(newest, at)
    return out


def test_a_lookup_ends_when_its_key_comes_or_at_its_limit(spark, tmp_path):
    tables = Tables(spark, str(tmp_path / "held"))
    schema = "seq long, ts_ms long, sink_table string, pk string, column_name string, value string"
    cell = lambda seq, at, pk, name, value: (seq, at, "dim_user_info", pk, name, value)
    hold_values(tables, spark.createDataFrame([cell(1, 100, "1", "id", "1"), cell(1, 100, "1", "gender", "F")], schema), -1)
    later = [cell(2, 2000, "1", "gender", "M"), cell(3, 3000, "1", "gender", None), cell(4, 66000, "2", "id", "2"), cell(4, 66000, "2", "gender", "F"),
             cell(5, 66001, "3", "id", "3"), cell(5, 66001, "3", "gender", "F")]
    hold_values(tables, spark.createDataFrame(later, schema), -1)
    lines = [("before the change", 1, 1999), ("at the change", 1, 2000), ("cleared", 1, 3000), ("comes at the limit", 2, 1000),
             ("comes too late", 3, 1000), ("never comes", 4, 1000), ("no key", None, 1000)]

    def answers():
        df = waiting_lookup(tables, WAIT_MS)(spark.createDataFrame(lines, "name string, user_id long, done_ms long"), "dim_user_info", ["gender"], "user_id", "user")
        return {r.name: (r.user_found, r.user__gender, r.done_ms) for r in df.collect()}
    want = {"before the change": (True, "F", 1999), "at the change": (True, "M", 2000), "cleared": (True, None, 3000),
            "comes at the limit": (True, "F", 66000), "comes too late": (False, None, 66000), "never comes": (False, None, 66000),
            "no key": (False, None, 1000)}
    assert answers() == want
    # values that no line can ask for any more are dropped, the last one before that time stays
    hold_values(tables, spark.createDataFrame([cell(6, 70000, "1", "gender", "F")], schema), 2500)
    held = {r.pk: [(v.ts_ms, v.column_name) for v in r.held] for r in tables.read(HELD).collect()}
    assert held["1"] == [(100, "id"), (2000, "gender"), (3000, "gender"), (70000, "gender")]
    del want["before the change"], lines[0]
    assert answers() == want
