"""Hand-built log lines for each boundary of parsing, splitting, flags, visits and bounces."""

import json

from pyspark.sql import functions as F

from shopflow.operators import logs, visits

DAY = 86_400_000
T0 = 1_780_272_000_000  # 2026-06-01 00:00:00 UTC


def line(mid, ts, page=None, start=None, is_new=None, displays=None, **extra):
    common = {"mid": mid}
    if is_new is not None:
        common["is_new"] = is_new
    rec = {"common": common, "ts": ts}
    if page is not None:
        rec["page"] = page
    if start is not None:
        rec["start"] = start
    if displays is not None:
        rec["displays"] = displays
    rec.update(extra)
    return json.dumps(rec)


def frame(spark, lines):
    rows = [(i + 1, None, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, line string")


def reasons(spark, lines):
    parsed = logs.parse_log_lines(frame(spark, lines))
    return [r.reason for r in parsed.orderBy("seq").collect()]


def test_dirty_reasons_cover_every_check(spark):
    good = line("m1", T0)
    lines = [None, "", "   ", good[:-5], good + " junk", good + good, good + ",", good + "]",
             '{"common":{"mid":"m1"},"ts":1,"ts":2}', "null", "[1]", '"ok"', "{}",
             '{"common":{"mid":""},"ts":1}', '{"common":{"mid":5},"ts":1}',
             '{"common":{"mid":"m"},"ts":"12a"}', '{"common":{"mid":"m"},"ts":1.5}',
             '{"common":{"mid":"m"},"ts":"123"}', good, " " + good + "\n"]
    assert reasons(spark, lines) == [
        "null", "not_json", "not_json", "not_json", "not_json", "not_json", "not_json", "not_json",
        "not_json", "not_object", "not_object", "not_object", "no_mid", "no_mid", "no_mid",
        "no_ts", "no_ts", None, None, None]


def test_start_and_page_split(spark):
    lines = [line("m", T0, start={}), line("m", T0 + 1, start=""), line("m", T0 + 2, start=None),
             line("m", T0 + 3, start={"entry": "icon", "loading_ms": 12}, displays=[{"item": "1"}]),
             line("m", T0 + 4, page={"page_id": "home"}, displays=[]),
             line("m", T0 + 5, page={"page_id": "cart", "last_page_id": "home"},
                  displays=[{"item": "7", "page_id": "stale"}, {"item": "8", "pos": 3}]),
             line("m", T0 + 6, displays={"item": "9"})]
    recs = logs.log_records(logs.parse_log_lines(frame(spark, lines)))
    starts = [r.seq for r in logs.start_records(recs).orderBy("seq").collect()]
    pages = [r.seq for r in logs.page_records(recs).orderBy("seq").collect()]
    assert starts == [1, 4]
    assert pages == [2, 3, 5, 6, 7]
    shown = logs.display_rows(recs).orderBy("seq", "display_index").collect()
    assert [(r.seq, r.display_index, r.page_id, r.item, r.pos) for r in shown] == [
        (6, 0, "cart", "7", None), (6, 1, "cart", "8", 3)]
    entry = logs.start_records(recs).filter("seq = 4").first()
    assert (entry.entry, entry.loading_ms) == ("icon", 12)


def test_new_visitor_flag_keeps_only_first_claim(spark):
    lines = [line("a", T0, page={"page_id": "p"}, is_new="1"),
             line("a", T0 + 1, page={"page_id": "p"}, is_new="1"),
             line("a", T0 + 2, page={"page_id": "p"}, is_new="0"),
             line("a", T0 + 30 * DAY, page={"page_id": "p"}, is_new="1"),
             line("b", T0 + 5, page={"page_id": "p"}, is_new="0"),
             line("b", T0 + 6, page={"page_id": "p"}, is_new="1"),
             line("b", T0 + 7, page={"page_id": "p"}, is_new="1"),
             line("b", T0 + 8, page={"page_id": "p"}, is_new="true"),
             line("b", T0 + 9, page={"page_id": "p"}),
             # the same time twice: the lower seq keeps the claim
             line("c", T0, page={"page_id": "p"}, is_new="1"),
             line("c", T0, page={"page_id": "p"}, is_new="1"),
             # case and trailing spaces make different devices
             line("C", T0, page={"page_id": "p"}, is_new="1"),
             line("c ", T0, page={"page_id": "p"}, is_new="1")]
    recs = logs.log_records(logs.parse_log_lines(frame(spark, lines)))
    got = [r.is_new for r in logs.new_visitor_flags(recs).orderBy("seq").collect()]
    assert got == ["1", "0", "0", "0", "0", "1", "0", "true", None, "1", "0", "1", "1"]


def test_unique_visit_cases(spark):
    lines = [line("m", T0 + 10, page={"page_id": "x", "last_page_id": "home"}),
             line("m", T0 + 20, page={"page_id": "e1"}),
             line("m", T0 + 30, page={"page_id": "e2", "last_page_id": ""}),
             line("m", T0 + DAY - 1, page={"page_id": "late"}),
             line("m", T0 + DAY, page={"page_id": "d2"}),
             line("m", T0 + 5, page={"page_id": "blank", "last_page_id": " "}),
             line("m", T0 + 15, page="not an object"),
             line("n", T0 + 2 * DAY, page={"page_id": "d3", "last_page_id": None})]
    recs = logs.log_records(logs.parse_log_lines(frame(spark, lines)))
    pages = visits.visit_pages(recs)
    uv = visits.unique_visits(pages.filter("is_entry")).orderBy("mid", "visit_date").collect()
    assert [(r.mid, str(r.visit_date), r.page_id) for r in uv] == [
        ("m", "2026-06-01", "e1"), ("m", "2026-06-02", "d2"), ("n", "2026-06-03", "d3")]


def _bounce_reasons(spark, pages, within_ms=10_000, bucket_ms=60_000):
    lines = [line(mid, ts, page={"page_id": pid} if entry else {"page_id": pid, "last_page_id": "p"})
             for mid, ts, pid, entry in pages]
    recs = logs.log_records(logs.parse_log_lines(frame(spark, lines)))
    out = visits.bounces(visits.visit_pages(recs), within_ms, bucket_ms)
    return sorted((r.page_id, r.reason) for r in out.collect())


def test_bounce_boundaries(spark):
    assert _bounce_reasons(spark, [("a", T0, "e", True), ("a", T0 + 9_999, "n", False)]) == []
    assert _bounce_reasons(spark, [("a", T0, "e", True), ("a", T0 + 10_000, "n", False)]) == [("e", "timed_out")]
    assert _bounce_reasons(spark, [("a", T0, "e0", True), ("a", T0 + 3_000, "e3", True),
                                   ("a", T0 + 5_000, "n", False)]) == [("e0", "matched")]
    assert _bounce_reasons(spark, [("a", T0, "e0", True), ("a", T0 + 3_000, "e3", True),
                                   ("a", T0 + 6_000, "e6", True)]) == [
        ("e0", "matched"), ("e3", "matched"), ("e6", "timed_out")]


def test_bounce_successor_across_buckets(spark):
    # the entry sits 1 ms before a bucket edge; its successor lies in the next bucket
    edge = (T0 // 60_000 + 1) * 60_000
    assert _bounce_reasons(spark, [("a", edge - 1, "e", True), ("a", edge + 5_000, "f", True),
                                   ("a", edge + 5_500, "n", False)]) == [("e", "matched")]
    assert _bounce_reasons(spark, [("a", edge - 1, "e", True), ("a", edge + 9_998, "n", False)]) == []


def test_bounce_conditions_are_columns(spark):
    # a match needs a successor on the "cart" page instead of another entry page
    lines = [line("a", T0, page={"page_id": "home"}),
             line("a", T0 + 2_000, page={"page_id": "cart", "last_page_id": "home"}),
             line("b", T0, page={"page_id": "home"}),
             line("b", T0 + 2_000, page={"page_id": "home"})]
    recs = logs.log_records(logs.parse_log_lines(frame(spark, lines)))
    pages = visits.visit_pages(recs).withColumn("to_cart", F.col("page_id") == "cart")
    got = sorted((r.mid, r.ts - T0, r.reason) for r in visits.bounces(pages, follows="to_cart").collect())
    assert got == [("a", 0, "matched"), ("b", 2_000, "timed_out")]
