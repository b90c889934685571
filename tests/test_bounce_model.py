"""Bounces from the bucketed window plan equal a direct per-device scan, for random pages."""

import json

from hypothesis import given, settings, strategies as st

from shopflow.operators import logs, visits

T0 = 1_780_272_000_000


def model(pages, within):
    """Direct reading of the rule: per device in (ts, seq) order, look at the next page."""
    out = {}
    by_mid = {}
    for seq, mid, ts, entry in pages:
        by_mid.setdefault(mid, []).append((ts, seq, entry))
    for rows in by_mid.values():
        rows.sort()
        for i, (ts, seq, entry) in enumerate(rows):
            if not entry:
                continue
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            if nxt is None or nxt[0] - ts >= within:
                out[seq] = "timed_out"
            elif nxt[2]:
                out[seq] = "matched"
    return out


page = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200_000), st.booleans())


@settings(max_examples=15, deadline=None)
@given(st.lists(page, min_size=1, max_size=40), st.sampled_from([(10_000, 60_000), (10_000, 10_000), (3_000, 7_000)]))
def test_bounces_match_direct_scan(spark, pages, params):
    within, bucket = params
    rows = [(i + 1, mid, T0 + off, entry) for i, (mid, off, entry) in enumerate(pages)]
    lines = [(seq, None, json.dumps({"common": {"mid": mid}, "ts": ts,
                                     "page": {"page_id": "p"} if entry else {"page_id": "p", "last_page_id": "q"}}))
             for seq, mid, ts, entry in rows]
    df = spark.createDataFrame(lines, "seq bigint, arrived_at timestamp, line string")
    recs = logs.log_records(logs.parse_log_lines(df))
    got = {r.seq: r.reason for r in visits.bounces(visits.visit_pages(recs), within, bucket).collect()}
    assert got == model(rows, within)
