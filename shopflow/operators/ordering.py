"""Order-dependent scans done in parallel.

``preceding_max`` gives every row the largest value among rows earlier in a global order.
A window without partitioning would pull the whole table into one task, so the order is cut
into contiguous chunks of equal width in the order column: each chunk computes a running
max in its own task, a table of one row per chunk supplies the max of all earlier chunks,
and the two are combined.  Chunk ids are plain arithmetic on the order column, so assigning
them costs the same at any number of chunks, and the chunk table is as small as the number
of chunks asked for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk ``i`` holds order values in ``[low + i * width, low + (i + 1) * width)``."""
    low: int
    width: int
    chunks: int


def chunk_layout(df: DataFrame, order_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> ChunkLayout:
    """Equal-width chunks of ``order_col`` holding about ``rows_per_chunk`` rows on average."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    if row is None or row.n == 0 or row.lo is None:
        return ChunkLayout(0, 1, 1)
    chunks = max(1, math.ceil(row.n / rows_per_chunk))
    width = max(1, math.ceil((row.hi - row.lo + 1) / chunks))
    return ChunkLayout(int(row.lo), int(width), chunks)


def preceding_max(df: DataFrame, order_col: str, value_col: str, layout: ChunkLayout,
                  out_col: str = "preceding_max") -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col`` (null for the first)."""
    if layout.chunks <= 1:
        whole = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.max(value_col).over(whole))
    offset = F.col(order_col).cast("decimal(20,0)") - F.lit(layout.low).cast("decimal(20,0)")
    chunked = df.withColumn("_chunk", F.floor(offset / F.lit(layout.width)).cast("bigint"))
    per_chunk = chunked.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    earlier = per_chunk.withColumn(
        "_before_chunk",
        F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_chunk", "_before_chunk")
    inside = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_before_row", F.max(value_col).over(inside))
    # one row per chunk: the number of chunks was chosen above, so the broadcast is bounded
    return (within.join(F.broadcast(earlier), "_chunk", "left")
            .withColumn(out_col, F.greatest("_before_chunk", "_before_row"))
            .drop("_chunk", "_before_chunk", "_before_row"))


def latest_so_far(rows: DataFrame, key: str, order: tuple[str, ...], value: str, into: str, width: int = 3_600_000) -> DataFrame:
    """Add the latest non-null ``value`` of the same ``key`` up to each row, the row itself included.

    ``order`` starts with an integer column, which cuts each key into periods of ``width``.  Rows are sorted within
    periods only; what a period inherits follows from one row for each earlier one, so a busy key is spread as well.
    """
    cut = rows.withColumn("period", F.expr(f"{order[0]} div {width}"))
    last = cut.where(F.col(value).isNotNull()).groupBy(key, "period").agg(F.max_by(value, F.struct(*order)).alias("last"))
    earlier = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = cut.select(key, "period").distinct().join(last, [key, "period"], "left")
    inherited = periods.select(key, "period", F.last("last", ignorenulls=True).over(earlier).alias("inherited"))
    within = Window.partitionBy(key, "period").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.join(inherited, [key, "period"])
            .withColumn(into, F.coalesce(F.last(value, ignorenulls=True).over(within), "inherited"))
            .drop("period", "inherited"))
