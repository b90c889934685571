"""The positions of a feed that a job has delivered, kept as intervals.

A feed is delivered nearly in order, so a few intervals tell what a million changes would need a million
entries for.  A change that comes for the first time far behind the others falls in a gap and is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.versions import Tables

DELIVERED = "delivered"
BLOCK = 1 << 20


def _joined(intervals: DataFrame, key: list[str]) -> DataFrame:
    """Intervals that overlap or follow each other without a gap become one."""
    order = Window.partitionBy(*key).orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("low") > F.coalesce(reached, F.col("low") - 2) + 1).cast("long")
    return (intervals.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
            .groupBy(*key, "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run"))


def undelivered(batch: DataFrame, positions_dir: str, batch_id: int, feed: tuple[str, ...] = ()) -> DataFrame:
    """The rows of a micro-batch whose ``seq`` no earlier batch held, each once; notes them as delivered.

    ``feed`` names the columns that tell apart feeds with positions of their own, such as a broker's
    topics.  A batch that is run again after a crash gets the rows that it got the first time.
    """
    tables = Tables(batch.sparkSession, positions_dir)
    rows = batch.dropDuplicates([*feed, "seq"]).withColumn("block", F.floor(F.col("seq") / F.lit(BLOCK)))
    key = [*feed, "block"]
    came = rows.select(*key, F.col("seq").alias("low"), F.col("seq").alias("high"))
    if DELIVERED in tables.schemas:
        known = tables.read(DELIVERED, {"before" if batch_id <= tables.batch else "after"}).select(*key, "low", "high")
        held = known.select(*[F.col(c).alias(f"held_{c}") for c in key], "low", "high")
        same = F.col("seq").between(F.col("low"), F.col("high"))
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"held_{c}"))
        rows = rows.join(held, same, "left_anti")
    else:
        known = came.limit(0)
    if batch_id > tables.batch:
        # neighbours in the batch are joined first, so known intervals meet few others
        after = _joined(_joined(came, key).unionByName(known), key)
        both = known.withColumn("part", F.lit("before")).unionByName(after.withColumn("part", F.lit("after")))
        tables.write(DELIVERED, both, {"before", "after"})
        tables.publish(batch_id)
    return rows.drop("block")
