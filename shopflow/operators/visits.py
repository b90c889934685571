"""Derived visit facts: daily unique visits and bounces.

Both work on page records that have a page object, per device (``mid``, compared exactly)
in ``(ts, seq)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date_of_ms
from shopflow.operators.logs import is_entry, page_records
from shopflow.operators.ordering import latest_so_far

BOUNCE_WITHIN_MS = 10_000
BOUNCE_BUCKET_MS = 60_000


def visit_pages(records: DataFrame) -> DataFrame:
    """Page records with a page object, flagged ``is_entry``."""
    return (page_records(records).filter(F.col("has_page"))
            .withColumn("is_entry", is_entry(F.col("last_page_id"))))


def unique_visits(entries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The first entry page per (mid, UTC day) by (ts, seq): mid, visit_date, seq, ts, page_id.

    ``min`` over a struct is a hash aggregate with partial aggregation, so a busy device is
    reduced inside each map task before the shuffle.
    """
    keyed = entries.withColumn("visit_date", utc_date_of_ms(F.col("ts")))
    first = F.min(F.struct("ts", "seq", "page_id", *extra)).alias("first")
    return (keyed.groupBy("mid", "visit_date").agg(first)
            .select("mid", "visit_date", "first.seq", "first.ts", "first.page_id",
                    *[f"first.{c}" for c in extra]))


def bounces(pages: DataFrame, within_ms: int = BOUNCE_WITHIN_MS,
            bucket_ms: int = BOUNCE_BUCKET_MS, starts: str = "is_entry",
            follows: str = "is_entry") -> DataFrame:
    """Entry pages that bounce, with ``reason`` 'matched' or 'timed_out'.

    ``starts`` and ``follows`` name boolean columns for the two conditions of the pattern:
    which pages can start a match and which successor completes it (both "is an entry
    page" by default).

    For an entry ``e`` and the next page record ``n`` of its device: 'matched' when ``n`` is
    an entry less than ``within_ms`` later, 'timed_out' when there is no ``n`` or it is at
    least ``within_ms`` later; otherwise no bounce.

    The successor only matters when it lies within ``within_ms``, so the search is local in
    time.  Pages are cut into (mid, time bucket) partitions of at least ``within_ms``; pages
    in the first ``within_ms`` of a bucket are copied to the previous bucket as look-ahead
    rows.  ``lead`` inside each partition then sees every successor that could decide a
    bounce, and a device with a third of all traffic is spread over many buckets instead of
    one task.
    """
    width = max(bucket_ms, within_ms)
    base = F.floor(F.col("ts") / F.lit(width))
    in_head = (F.col("ts") - base * F.lit(width)) < F.lit(within_ms)
    copies = F.when(in_head, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (pages.select("seq", "mid", "ts", "page_id", F.col(starts).alias("_starts"),
                           F.col(follows).alias("_follows"), F.explode(copies).alias("copy"))
              .withColumn("bucket", base - F.col("copy")))
    w = Window.partitionBy("mid", "bucket").orderBy("ts", "seq")
    nxt = (spread.withColumn("next_ts", F.lead("ts").over(w))
           .withColumn("next_is_entry", F.lead("_follows").over(w))
           .filter((F.col("copy") == 0) & F.col("_starts")))
    reason = (F.when(F.col("next_ts").isNull() | (F.col("next_ts") - F.col("ts") >= within_ms),
                     "timed_out")
              .when(F.col("next_is_entry"), "matched"))
    return (nxt.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("seq", "mid", "ts", "page_id", "reason"))


def visit_details(pages: DataFrame) -> DataFrame:
    """One row per visit: seq, mid, has_entry, start_ts, end_ts, pages, path.

    A visit lasts from an entry page to the page before the device's next entry page, however long the pauses.
    Pages before a device's first entry page are one visit without an entry.  ``path`` has the ids of all pages in order.
    """
    marked = pages.select("seq", "mid", "ts", "page_id", F.when(F.col("is_entry"), F.col("seq")).alias("entry_seq"))
    step = F.struct("ts", "seq", "page_id")
    return (latest_so_far(marked, "mid", ("ts", "seq"), "entry_seq", "visit")
            .groupBy("mid", "visit")
            .agg(F.array_sort(F.collect_list(step)).alias("steps"))
            .select(F.col("steps")[0]["seq"].alias("seq"), "mid", F.col("visit").isNotNull().alias("has_entry"),
                    F.col("steps")[0]["ts"].alias("start_ts"), F.element_at("steps", -1)["ts"].alias("end_ts"),
                    F.size("steps").cast("long").alias("pages"), F.col("steps.page_id").alias("path")))
